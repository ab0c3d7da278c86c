"""Licence notices in full, as their publishers word them."""

from __future__ import annotations

import pytest

from growthwatch.llm import licenses

GNU = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU {} Public License as published by
the Free Software Foundation, either version {} of the License, or
(at your option) any later version."""
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice. """
NOTICES = {
    GNU.format("General", 3): "GPL-3.0",
    GNU.format("Lesser General", 3): "LGPL-3.0",
    GNU.format("Affero General", 3): "AGPL-3.0",
    """Licensed under the Apache License, Version 2.0 (the "License");
    you may not use this file except in compliance with the License. You may obtain a copy.""": "Apache-2.0",
    """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal
    in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
    copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:""": "MIT",
    "Licensed under the BSD 2-Clause License": "BSD-2-Clause",
    "Licensed under the BSD 3-Clause License": "BSD-3-Clause",
    BSD: "BSD-2-Clause",
    BSD + "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.": "BSD-3-Clause",
    "This work is licensed under CC BY-ND 4.0": "CC-BY-ND-4.0",
    "Licensed under CC BY-NC-SA 4.0.": "CC-BY-NC-SA-4.0",
    "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.": "CC-BY-NC-ND-4.0",
    # Licences without a template.
    "Licensed under CC BY 2.5": None,
    GNU.format("Lesser General", "2.1"): None,
    "Licensed under the Example License, Version 7": None,
}


@pytest.fixture(scope="module")
def found(spark):
    pages = spark.createDataFrame([(n, f"https://host{n}.example/a/b", f"<p>Some text.</p><p>{text}</p>") for n, text in enumerate(NOTICES)], "page_id long, url string, html string")
    return {row.page_id: row.license for row in licenses.scan_licenses(pages).collect()}


def test_notices_in_full(found):
    assert [found[n] for n in range(len(NOTICES))] == list(NOTICES.values())
