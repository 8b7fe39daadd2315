"""Templates for licence scanning: one-line notices, standard file headers and short licence texts."""

from typing import NamedTuple


class Template(NamedTuple):
    """A licence's SPDX identifier and one variant of its text."""

    license: str
    text: str


# Format strings for one-line licence notices.
_NOTICE_FORMATS = (
    "Licensed under {}",
    "Licensed under the {}",
    "Released under the {}",
    "Distributed under the {}",
    "Distributed under the terms of the {}",
    "This work is licensed under the {}",
    "This project is licensed under the {}",
)
# Licence names used in notices, keyed by SPDX identifier.
_LICENSE_NAMES = {
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License",),
    "BSL-1.0": ("Boost Software License, Version 1.0",),
    "CC0-1.0": ("CC0 1.0", "CC0 1.0 Universal Public Domain Dedication"),
    "EPL-2.0": ("Eclipse Public License 2.0",),
    "ISC": ("ISC License",),
    "MIT": ("MIT License",),
    "MPL-2.0": ("Mozilla Public License 2.0", "Mozilla Public License, version 2.0"),
}
# Full name and versions of each GNU licence.
_GNU_LICENSES = {
    "AGPL": ("GNU Affero General Public License", ("3",)),
    "GPL": ("GNU General Public License", ("2", "3")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3")),
}
# Creative Commons licence variants, term abbreviations and versions.
_CC_VARIANTS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_VERSIONS = {"3.0": "Unported", "4.0": "International"}

# Standard headers and texts, as specified by each licence.
_APACHE_HEADER = """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
    with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
    Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
    on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License
    for the specific language governing permissions and limitations under the License.
"""
_GNU_GRANT = """
    This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published
    by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.
"""
_MOZILLA_HEADER = """
    This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
    distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
_MIT_GRANT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
    documentation files (the "Software"), to deal in the Software without restriction, including without limitation
    the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
    to permit persons to whom the Software is furnished to do so, subject to the following conditions:
"""
_MIT_TERMS = """
    The above copyright notice and this permission notice shall be included in all copies or substantial portions of
    the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
    NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO
    EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN
    ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR
    OTHER DEALINGS IN THE SOFTWARE.
"""
_ISC_GRANT = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
    granted, provided that the above copyright notice and this permission notice appear in all copies.
"""
_BSD_CLAUSES = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list
    of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
    notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution.
"""
_BSD_THIRD_CLAUSE = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
    THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
    INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
    DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
    SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
    SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
    WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE
    USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""


def standard_templates() -> list[Template]:
    """Return the built-in templates for common software and content licences."""
    license_names = dict(_LICENSE_NAMES)
    templates = [
        Template("Apache-2.0", _APACHE_HEADER),
        Template("BSD-2-Clause", _BSD_CLAUSES + _BSD_DISCLAIMER),
        Template("BSD-3-Clause", _BSD_CLAUSES + _BSD_THIRD_CLAUSE + _BSD_DISCLAIMER),
        Template("ISC", _ISC_GRANT),
        Template("LicenseRef-All-Rights-Reserved", "All rights reserved"),
        Template("MIT", _MIT_GRANT),
        Template("MIT", _MIT_GRANT + _MIT_TERMS),
        Template("MPL-2.0", _MOZILLA_HEADER),
        Template(
            "Unlicense",
            "This is free and unencumbered software released into the public domain",
        ),
    ]
    for family, (name, versions) in _GNU_LICENSES.items():
        for version in versions:
            spdx_id = f"{family}-{float(version)}"
            license_names[spdx_id] = (
                f"{name}, version {version}",
                f"{name} v{float(version)}",
            )
            templates.append(
                Template(spdx_id, _GNU_GRANT.format(name=name, version=version))
            )
    for code in _CC_VARIANTS:
        terms = "-".join(_CC_TERMS[term] for term in code.split("-"))
        for version, scope in _CC_VERSIONS.items():
            spdx_id = f"CC-{code}-{version}"
            license_names[spdx_id] = (f"CC {code} {version}",)
            notice = f"This work is licensed under a Creative Commons {terms} {version} {scope} License"
            templates.append(Template(spdx_id, notice))
    for spdx_id, aliases in license_names.items():
        templates.append(Template(spdx_id, f"SPDX-License-Identifier: {spdx_id}"))
        templates += [
            Template(spdx_id, notice.format(name))
            for name in aliases
            for notice in _NOTICE_FORMATS
        ]
    return templates
