"""Text templates for common public licenses and their notices, labelled with SPDX identifiers."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A license text variant. A match must also contain the phrases in `marks`, which distinguish similar licenses."""

    license: str
    family: str
    text: str
    marks: tuple[str, ...] = ()


_WARRANTY_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
THE {} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software. """ + _WARRANTY_DISCLAIMER.format(
    "AUTHORS OR COPYRIGHT HOLDERS"
)

UNLICENSE = """This is free and unencumbered software released into the public domain.
Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form
or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.
In jurisdictions that recognize copyright laws, the author or authors of this software dedicate any and all copyright
interest in the software to the public domain. We make this dedication for the benefit of the public at large and to
the detriment of our heirs and successors. We intend this dedication to be an overt act of relinquishment in
perpetuity of all present and future rights to this software under copyright law. """ + _WARRANTY_DISCLAIMER.format(
    "AUTHORS"
)

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
BSD_2_CLAUSE = _BSD.format("")
BSD_3_CLAUSE = _BSD.format(
    """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission."""
)

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the {name}
as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details."""

_GNU_LICENSES = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)
_CREATIVE_COMMONS = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "restricted"),
    ("BY-NC", "Attribution-NonCommercial", "restricted"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"),
)


def _build_standard_templates() -> list[Template]:
    def build_notice(
        spdx_id: str, family: str, prefix: str, *required_phrases: str
    ) -> Template:
        return Template(
            spdx_id, family, " ".join([prefix, *required_phrases]), required_phrases
        )

    templates = [
        Template("MIT", "permissive", MIT),
        Template("ISC", "permissive", ISC),
        Template("BSD-2-Clause", "permissive", BSD_2_CLAUSE),
        Template("BSD-3-Clause", "permissive", BSD_3_CLAUSE),
        Template("Apache-2.0", "permissive", APACHE_HEADER, ("Apache License",)),
        Template("MPL-2.0", "copyleft", MOZILLA_HEADER, ("Mozilla Public License",)),
        Template("Unlicense", "public-domain", UNLICENSE),
        build_notice("MIT", "permissive", "under the", "MIT License"),
        build_notice("ISC", "permissive", "under the", "ISC License"),
        build_notice(
            "BSD-2-Clause", "permissive", "under the", "BSD 2-Clause", "License"
        ),
        build_notice(
            "BSD-3-Clause", "permissive", "under the", "BSD 3-Clause", "License"
        ),
        build_notice(
            "Apache-2.0", "permissive", "under the", "Apache License, Version 2.0"
        ),
        build_notice(
            "MPL-2.0", "copyleft", "under the", "Mozilla Public License", "2.0"
        ),
        build_notice("CC0-1.0", "public-domain", "under", "CC0 1.0"),
        build_notice(
            "LicenseRef-All-Rights-Reserved", "proprietary", "", "All rights reserved"
        ),
    ]
    for spdx_id, name, version in _GNU_LICENSES:
        required_phrases = (name, f"version {version}")
        templates.append(
            Template(
                spdx_id,
                "copyleft",
                GNU_HEADER.format(name=name, version=version),
                required_phrases,
            )
        )
        templates.append(
            build_notice(spdx_id, "copyleft", "under the", *required_phrases)
        )
    for code, name, family in _CREATIVE_COMMONS:
        for version in ("3.0", "4.0"):
            spdx_id = f"CC-{code}-{version}"
            templates.append(
                build_notice(spdx_id, family, "under", f"CC {code} {version}")
            )
            templates.append(
                build_notice(
                    spdx_id, family, "under a", f"Creative Commons {name} {version}"
                )
            )
    families = {
        template.license: template.family
        for template in templates
        if template.family != "proprietary"
    }
    return templates + [
        build_notice(name, family, "SPDX-License-Identifier:", name)
        for name, family in families.items()
    ]


STANDARD_TEMPLATES = tuple(_build_standard_templates())
