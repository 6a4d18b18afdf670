"""Known licence texts and notices by SPDX identifier."""

from __future__ import annotations

import re
from importlib.resources import files

MIT_GRANT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.
"""

ZERO_BSD_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.
"""

ISC_DISCLAIMER = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""

BSD_GRANT = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""

BSD_NO_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""

BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

ZLIB = """
This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable
for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it
and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If
you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not
required.

2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.

3. This notice may not be removed or altered from any source distribution.
"""

APACHE_NOTICE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.
"""

MPL_NOTICE = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

# Whole texts, with and without their usual title. Copyright lines are no part of a licence.
TEXTS = [
    ("MIT", MIT_GRANT), ("MIT", "MIT License" + MIT_GRANT), ("MIT", "The MIT License (MIT)" + MIT_GRANT),
    ("ISC", ISC_GRANT + ISC_DISCLAIMER), ("ISC", "ISC License" + ISC_GRANT + ISC_DISCLAIMER),
    ("0BSD", ZERO_BSD_GRANT + ISC_DISCLAIMER), ("0BSD", "BSD Zero Clause License" + ZERO_BSD_GRANT + ISC_DISCLAIMER),
    ("BSD-2-Clause", BSD_GRANT + BSD_DISCLAIMER),
    ("BSD-2-Clause", "BSD 2-Clause License" + BSD_GRANT + BSD_DISCLAIMER),
    ("BSD-3-Clause", BSD_GRANT + BSD_NO_ENDORSEMENT + BSD_DISCLAIMER),
    ("BSD-3-Clause", "BSD 3-Clause License" + BSD_GRANT + BSD_NO_ENDORSEMENT + BSD_DISCLAIMER),
    ("Zlib", ZLIB), ("Zlib", "zlib License" + ZLIB), ("Apache-2.0", APACHE_NOTICE), ("MPL-2.0", MPL_NOTICE),
    ("LicenseRef-all-rights-reserved", "All rights reserved."),
]

# Names that one-line notices give to licences.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0"],
    "MIT": ["MIT License", "MIT"],
    "BSD-2-Clause": ["BSD 2-Clause License", "BSD-2-Clause"],
    "BSD-3-Clause": ["BSD 3-Clause License", "BSD-3-Clause"],
    "ISC": ["ISC License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL-2.0"],
    "GPL-2.0-only": ["GNU General Public License, version 2", "GPL-2.0", "GPLv2"],
    "GPL-3.0-only": ["GNU General Public License, version 3", "GPL-3.0", "GPLv3"],
    "LGPL-3.0-only": ["GNU Lesser General Public License, version 3", "LGPL-3.0"],
    "AGPL-3.0-only": ["GNU Affero General Public License, version 3", "AGPL-3.0"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero 1.0"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"],
}

NOTICES = [
    "Licensed under {}.", "Licensed under the {}.", "This work is licensed under {}.", "This work is licensed under the {}.",
    "This work is licensed under a {}.", "This project is licensed under the {}.", "Released under the {}.",
    "Distributed under the {}.", "SPDX-License-Identifier: {}",
]


# Longer licences are files named by their identifier. Copies of them often lack what follows the
# terms, and older ones give an earlier address of the Free Software Foundation.
TERMS_END = "END OF TERMS AND CONDITIONS"
ADDRESS = r"51 Franklin St(?:reet)?, Fifth Floor, Boston,? MA\s+02110-1301,?\s+USA"
EARLIER_ADDRESSES = ["59 Temple Place, Suite 330, Boston, MA 02111-1307 USA", "675 Mass Ave, Cambridge, MA 02139, USA"]


def long_texts() -> list[tuple[str, str]]:
    """Identifier and text of the longer licences in the versions that are in use."""
    out = []
    for file in sorted(files("tessera.llm").joinpath("licenses").iterdir(), key=lambda f: f.name):
        text = file.read_text(encoding="utf-8")
        versions = {text} | {re.sub(ADDRESS, other, text) for other in EARLIER_ADDRESSES}
        for version in sorted(versions):
            terms, mark, _ = version.partition(TERMS_END)
            out += [(file.name.removesuffix(".txt"), t) for t in dict.fromkeys([version, terms + mark, terms])]
    return out


def known_licenses() -> list[tuple[str, str]]:
    """Identifier and text of every known licence text and one-line notice."""
    return TEXTS + long_texts() + [(spdx, notice.format(name)) for spdx, names in NAMES.items()
                    for name in [*names, spdx] for notice in NOTICES]
