"""Default templates for the license scan, keyed by SPDX identifier.

Each license has its common one-line notices and its standard header. Short licenses also include their terms, and
long ones their title, which is enough to identify a file containing the full text.
"""

from __future__ import annotations

_NO_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT,
TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

_BSD_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_GNU_HEADER = """This {work} is free software: you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}

# "All rights reserved" also precedes many open-source licenses, so it applies only when nothing else matches.
RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def _build_notices(*names: str) -> list[str]:
    prefixes = (
        "Licensed under",
        "Released under",
        "Distributed under",
        "This work is licensed under",
    )
    return [f"{prefix} {name}" for name in names for prefix in prefixes]


def _gnu_templates(
    name: str, version: str, date: str, work: str = "program"
) -> list[str]:
    header = _GNU_HEADER.format(work=work, name=name, version=version)
    return [
        header,
        f"{name} Version {version}, {date}",
        *_build_notices(f"the {name}, version {version}"),
    ]


def _versioned_license_templates(name: str, version: str) -> list[str]:
    header = f"This program is made available under the terms of the {name} {version}"
    return [
        f"{name} Version {version}",
        header,
        *_build_notices(f"the {name} {version}", f"the {name}, Version {version}"),
    ]


def _creative_commons_templates(code: str) -> list[str]:
    terms = "-".join(_CREATIVE_COMMONS_TERMS[term] for term in code.split("-"))
    return _build_notices(
        f"CC {code} 4.0", f"a Creative Commons {terms} 4.0 International License"
    )


_LICENSE_TEXTS = {
    "AGPL-3.0": _gnu_templates(
        "GNU Affero General Public License", "3", "19 November 2007"
    ),
    "Apache-2.0": [
        _APACHE_HEADER,
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
        *_build_notices("the Apache License, Version 2.0"),
    ],
    "BSD-2-Clause": [
        f"{_BSD_TWO_CLAUSES} {_BSD_DISCLAIMER}",
        *_build_notices("the BSD 2-Clause License"),
    ],
    "BSD-3-Clause": [
        f"{_BSD_TWO_CLAUSES} {_BSD_THIRD_CLAUSE} {_BSD_DISCLAIMER}",
        *_build_notices("the BSD 3-Clause License"),
    ],
    "BSL-1.0": _versioned_license_templates("Boost Software License", "1.0"),
    "BUSL-1.1": _versioned_license_templates("Business Source License", "1.1"),
    **{
        f"CC-{code}-4.0": _creative_commons_templates(code)
        for code in ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA")
    },
    "CC0-1.0": ["CC0 1.0 Universal", *_build_notices("CC0 1.0")],
    "CDDL-1.0": _versioned_license_templates(
        "Common Development and Distribution License", "1.0"
    ),
    "Elastic-2.0": _versioned_license_templates("Elastic License", "2.0"),
    "EPL-1.0": _versioned_license_templates("Eclipse Public License", "1.0"),
    "EPL-2.0": _versioned_license_templates("Eclipse Public License", "2.0"),
    "EUPL-1.2": _versioned_license_templates("European Union Public Licence", "1.2"),
    "GPL-1.0": _gnu_templates("GNU General Public License", "1", "February 1989"),
    "GPL-2.0": _gnu_templates("GNU General Public License", "2", "June 1991"),
    "GPL-3.0": _gnu_templates("GNU General Public License", "3", "29 June 2007"),
    "ISC": [_ISC_GRANT, *_build_notices("the ISC License")],
    "LGPL-2.0": _gnu_templates(
        "GNU Library General Public License", "2", "June 1991", "library"
    ),
    "LGPL-2.1": _gnu_templates(
        "GNU Lesser General Public License", "2.1", "February 1999", "library"
    ),
    "LGPL-3.0": _gnu_templates(
        "GNU Lesser General Public License", "3", "29 June 2007", "library"
    ),
    "MIT": [
        _MIT_GRANT,
        f"{_MIT_GRANT} {_NO_WARRANTY}",
        *_build_notices("the MIT License"),
    ],
    "MPL-1.1": [
        "Mozilla Public License Version 1.1",
        *_build_notices("the Mozilla Public License 1.1"),
    ],
    "MPL-2.0": [
        _MPL_HEADER,
        "Mozilla Public License Version 2.0",
        *_build_notices("the Mozilla Public License 2.0"),
    ],
    "SSPL-1.0": _versioned_license_templates("Server Side Public License", "1"),
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
    "Zlib": _build_notices("the zlib License"),
}

TEMPLATES: dict[str, list[str]] = {
    **{
        name: [*texts, f"SPDX-License-Identifier: {name}"]
        for name, texts in _LICENSE_TEXTS.items()
    },
    RIGHTS_RESERVED: ["All rights reserved."],
}
