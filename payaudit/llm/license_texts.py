"""Known licences: their full texts and the usual one-line notices.

Short texts stand here, long ones in the folder ``licenses``, named by their SPDX
identifier. The first paragraph of each is its title.
"""

from __future__ import annotations

from pathlib import Path

_FOLDER = Path(__file__).parent / "licenses"

#: SPDX identifier and the names that notices use.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0"],
    "MIT": ["MIT License", "MIT"],
    "BSD-2-Clause": ["BSD 2-Clause License", "BSD-2-Clause"],
    "BSD-3-Clause": ["BSD 3-Clause License", "BSD-3-Clause"],
    "ISC": ["ISC License", "ISC"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "MPL-2.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GPL-2.0"],
    "GPL-3.0": ["GNU General Public License, version 3", "GPL-3.0"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPL-3.0"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPL-3.0"],
    "CC0-1.0": ["CC0 1.0", "CC0-1.0"],
    "CC-BY-4.0": ["CC BY 4.0", "CC-BY-4.0"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "CC-BY-SA-4.0"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "CC-BY-NC-4.0"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "CC-BY-ND-4.0"],
}

#: Sentences that place a work under a licence.
NOTICES = [
    "Licensed under {}",
    "Licensed under the {}",
    "This work is licensed under {}",
    "This work is licensed under the {}",
    "Released under {}",
    "Released under the {}",
    "SPDX-License-Identifier: {}",
]

#: A notice that grants nothing.
RESERVED = {"LicenseRef-All-Rights-Reserved": "All rights reserved."}

MIT = """MIT License

Copyright (c) <year> <copyright holders>

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

ISC = """ISC License

Copyright (c) <year> <owner>

Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.
"""

BSD_2 = """BSD 2-Clause License

Copyright (c) <year> <owner>

Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""


BSD_3 = BSD_2.replace("BSD 2-Clause", "BSD 3-Clause").replace(
    "\n\nTHIS SOFTWARE",
    "\n\n3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."
    "\n\nTHIS SOFTWARE",
)

#: Other titles that the texts go by. Every text is known without a title as well.
TITLES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License Version 2.0, January 2004"],
    "MIT": ["The MIT License (MIT)", "The MIT License", "MIT License (MIT)"],
    "BSD-2-Clause": ["The BSD 2-Clause License", "Simplified BSD License", "BSD License"],
    "BSD-3-Clause": ["The BSD 3-Clause License", "New BSD License", "BSD License"],
    "ISC": ["The ISC License", "ISC License (ISC)", "ISC License (ISCL)"],
    "CC0-1.0": ["Creative Commons CC0 1.0 Universal"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International"],
    "CC-BY-SA-4.0": ["Creative Commons Attribution-ShareAlike 4.0 International"],
}

#: Other wordings in use: each set of replacements is made or not.
RESERVED_LINE = {">\n": ">\nAll rights reserved.\n"}
UNNUMBERED = {f"\n{number}. ": "\n* " for number in (1, 2, 3)}
OWNER = {"COPYRIGHT HOLDER OR": "COPYRIGHT OWNER OR"}
BY_AUTHOR = {"COPYRIGHT HOLDERS AND": "AUTHOR AND", "COPYRIGHT HOLDER OR": "AUTHOR OR"}
WORDINGS = {
    "MIT": [RESERVED_LINE, {"this permission notice shall": "this permission notice (including the next paragraph) shall"}],
    "ISC": [RESERVED_LINE, {"and/or distribute": "and distribute"}, {"THE AUTHOR": "THE COPYRIGHT HOLDER"}, {"THE AUTHOR": "ISC"}],
    "BSD-2-Clause": [RESERVED_LINE, UNNUMBERED, OWNER, BY_AUTHOR],
    "BSD-3-Clause": [
        RESERVED_LINE, UNNUMBERED, OWNER, BY_AUTHOR,
        {"the copyright holder nor": "the author nor"}, {"the copyright holder nor": "the University nor"},
    ],
    "GPL-2.0": [{"51 Franklin Street, Fifth Floor, Boston, MA 02110-1301": "59 Temple Place, Suite 330, Boston, MA 02111-1307"}],
}

#: Where advice on using a licence begins, which many copies leave out.
ADVICE = ["APPENDIX: How to apply", "How to Apply These Terms"]
#: Stands before and after the terms of Creative Commons licences.
RULE = "\n" + "=" * 71 + "\n"


def full_texts() -> dict[str, str]:
    """The full text of each licence that has one here, by identifier."""
    long = {path.stem: path.read_text(encoding="utf-8") for path in sorted(_FOLDER.glob("*.txt"))}
    return {"MIT": MIT, "ISC": ISC, "BSD-2-Clause": BSD_2, "BSD-3-Clause": BSD_3, **long}


def wordings(license_id: str, text: str) -> list[str]:
    """A full text in every combination of its usual wordings."""
    found = {text: None}
    for replacements in WORDINGS.get(license_id, []):
        for other in list(found):
            for old, new in replacements.items():
                other = other.replace(old, new)
            found[other] = None
    return list(found)


def usual_forms(license_id: str, text: str) -> list[str]:
    """A full text under its usual titles, with and without what surrounds the terms."""
    title, _, body = text.strip().partition("\n\n")
    bodies = [body, *(body[: body.rindex(advice)] for advice in ADVICE if advice in body)]
    if RULE in body:
        bodies.append(body.split(RULE)[1])
    return [f"{first}\n\n{rest}" for first in (title, "", *TITLES.get(license_id, [])) for rest in bodies]


def known_licenses() -> list[tuple[str, str]]:
    """(identifier, text) of every known licence text and notice."""
    notices = [
        (license_id, notice.format(name))
        for license_id, names in NAMES.items()
        for name in names
        for notice in NOTICES
    ]
    texts = [
        (license_id, form)
        for license_id, text in full_texts().items()
        for wording in wordings(license_id, text)
        for form in usual_forms(license_id, wording)
    ]
    return [*texts, *RESERVED.items(), *notices]
