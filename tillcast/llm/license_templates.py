"""Short notices, standard headers and full texts of common licenses, keyed by SPDX identifier.

Long texts are loaded from ``license_texts``. The licenses in ``TITLES`` have no text there, so
their license files are identified by title instead.
"""

from importlib import resources

PROPRIETARY = "LicenseRef-Proprietary"

_GNU_HEADER = """
    This program is free software: you can redistribute it and/or modify it under the terms of the
    GNU {name} as published by the Free Software Foundation, either version {version} of the
    License, or (at your option) any later version. This program is distributed in the hope that it
    will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY
    or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details. You should have
    received a copy of the GNU {name} along with this program."""
_GNU_LICENSES = {
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
    "AGPL-3.0": ("Affero General Public License", "3"),
}

_CREATIVE_COMMONS = {
    "CC-BY-4.0": "Attribution 4.0 International",
    "CC-BY-SA-4.0": "Attribution-ShareAlike 4.0 International",
    "CC-BY-NC-4.0": "Attribution-NonCommercial 4.0 International",
    "CC-BY-ND-4.0": "Attribution-NoDerivatives 4.0 International",
    "CC0-1.0": "CC0 1.0 Universal Public Domain Dedication",
}

_APACHE_HEADER = """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
    in compliance with the License. You may obtain a copy of the License at
    http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
    writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
    WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
    specific language governing permissions and limitations under the License."""

_MOZILLA_HEADER = """
    This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
    of the MPL was not distributed with this file, You can obtain one at
    https://mozilla.org/MPL/2.0/."""

_MIT_TEXT = """
    MIT License. Permission is hereby granted, free of charge, to any person obtaining a copy of
    this software and associated documentation files (the "Software"), to deal in the Software
    without restriction, including without limitation the rights to use, copy, modify, merge,
    publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
    whom the Software is furnished to do so, subject to the following conditions: The above
    copyright notice and this permission notice shall be included in all copies or substantial
    portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND,
    EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR
    A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE
    LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
    OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
    IN THE SOFTWARE."""

_BSD_TEXT = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: 1. Redistributions of source code must retain
    the above copyright notice, this list of conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution. {third_clause} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND
    CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
    IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO
    EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
    SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
    SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
    CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
    NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF
    THE POSSIBILITY OF SUCH DAMAGE."""
_BSD_THIRD_CLAUSE = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission."""

_NOTICES = {
    "Apache-2.0": (_APACHE_HEADER, "Licensed under the Apache License, Version 2.0."),
    "MIT": (
        _MIT_TEXT,
        "Licensed under the MIT License.",
        "Released under the MIT License.",
    ),
    "BSD-2-Clause": (
        _BSD_TEXT.format(third_clause=""),
        "Licensed under the BSD 2-Clause License.",
    ),
    "BSD-3-Clause": (
        _BSD_TEXT.format(third_clause=_BSD_THIRD_CLAUSE),
        "Licensed under the BSD 3-Clause License.",
    ),
    "MPL-2.0": (_MOZILLA_HEADER, "Licensed under the Mozilla Public License 2.0."),
    **{
        identifier: (
            _GNU_HEADER.format(name=name, version=version),
            f"Licensed under the GNU {name}, version {version}.",
        )
        for identifier, (name, version) in _GNU_LICENSES.items()
    },
    **{
        identifier: (
            f"This work is licensed under a Creative Commons {name} License.",
            f"Licensed under {identifier}.",
        )
        for identifier, name in _CREATIVE_COMMONS.items()
    },
    # Include these earlier versions so their full texts are not misclassified as later ones.
    **dict.fromkeys(("GPL-1.0", "LGPL-2.0", "MPL-1.1"), ()),
    PROPRIETARY: ("All rights reserved.", "Copyright (c). All rights reserved."),
}

FULL_TEXTS = {
    file.name.removesuffix(".txt"): file.read_text(encoding="utf-8")
    for file in (resources.files(__package__) / "license_texts").iterdir()
    if file.name.endswith(".txt")
}
# The AGPL shares most of its text with the GPL and would be misclassified without its title.
TITLES = {
    "AGPL-3.0": "GNU Affero General Public License Version 3, 19 November 2007",
    **{key: name for key, name in _CREATIVE_COMMONS.items() if key not in FULL_TEXTS},
}

COMMON_LICENSES: dict[str, tuple[str, ...]] = {
    name: (*notices, *(texts[name] for texts in (FULL_TEXTS, TITLES) if name in texts))
    for name, notices in _NOTICES.items()
}
