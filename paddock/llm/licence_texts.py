"""Texts of common licences and the sentences that state them, by SPDX identifier.

Long texts are files of the folder `licences`, named by identifier.  "Or later" is
not told apart from the version that is named.
"""

import re
from importlib.resources import files

_AS_IS = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE
AND NONINFRINGEMENT. """

_BSD_CLAUSES = """Redistribution and use in source and binary forms, with or without modification,
are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
"""

_BSD_NAME_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior
written permission.
"""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with
or without fee is hereby granted"""

_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD
TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER
RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER
TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_SHORT_TEXTS = [
    ("MIT", """MIT License
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense,
and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.
""" + _AS_IS + """IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR
OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", f"""ISC License
{_ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies.
{_ISC_DISCLAIMER}"""),
    ("0BSD", f"""BSD Zero Clause License
{_ISC_GRANT}.
{_ISC_DISCLAIMER}"""),
    ("BSD-2-Clause", "BSD 2-Clause License\n" + _BSD_CLAUSES + _BSD_DISCLAIMER),
    ("BSD-3-Clause", "BSD 3-Clause License\n" + _BSD_CLAUSES + _BSD_NAME_CLAUSE + _BSD_DISCLAIMER),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and limitations under the License."""),
]

# The Free Software Foundation's address in GNU licences, which moved over the years.
_ADDRESS = r"51 Franklin St(?:reet)?, Fifth Floor, Boston,? MA\s+02110-1301\s+USA"
_ADDRESSES = ["51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA",
              "51 Franklin St, Fifth Floor, Boston, MA 02110-1301 USA",
              "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA", "675 Mass Ave, Cambridge, MA 02139, USA"]
_APPENDIX = r"(?m)^\s*(?:END OF TERMS AND CONDITIONS|ADDENDUM: How to use|EXHIBIT A -|Exhibit A - )"


def _forms(text: str) -> list[str]:
    """A licence as it is used: with and without its title and the advice after its terms."""
    text = text.strip()
    terms = re.split(_APPENDIX, text)[0]
    closed = terms + "END OF TERMS AND CONDITIONS" if "END OF TERMS AND CONDITIONS" in text else terms
    forms = {form: None for own in (text, terms, closed) for form in (own, re.split(r"\n\s*\n", own, maxsplit=1)[1])}
    return list({re.sub(_ADDRESS, address, form): None for form in [*forms] for address in _ADDRESSES})


def _short_forms(licence: str, text: str) -> list[str]:
    """A short licence under its usual titles and without one, with clauses numbered or not."""
    title, terms = text.split("\n", 1)
    forms = [text] if text.startswith("Licensed") else [text, terms, *[
        f"{name}\n{terms}" for name in (f"The {title}", f"{title} ({licence})", f"The {title} ({licence})")]]
    forms += [form.replace("copy, modify, and/or distribute", "copy, modify, and distribute") for form in forms]
    return list(dict.fromkeys([*forms, *[re.sub(r"(?m)^[1-3]\. ", "* ", form) for form in forms]]))


def _versions(names: list[str], version: str) -> list[str]:
    """The ways to name a version of a licence."""
    return [form for name in names for n in dict.fromkeys([version, version.removesuffix(".0")])
            for form in (f"{name} version {n}", f"{name} v{n}", f"{name} {n}", f"{name}v{n}", f"version {n} of the {name}",
                         f"{name} {n} License", f"{name} v{n} License", f"{name}v{n} License")]


def _gnu(kind: str, short: str) -> list[str]:
    return [f"GNU {kind} License", f"{kind} License", f"GNU {kind} License ({short})", f"GNU {short}", short]


_VERSIONED = [
    ("Apache", ["Apache License", "Apache", "Apache Software License"], ["1.0", "1.1", "2.0"]),
    ("GPL", _gnu("General Public", "GPL"), ["1.0", "2.0", "3.0"]),
    ("LGPL", _gnu("Lesser General Public", "LGPL"), ["2.1", "3.0"]),
    ("LGPL", _gnu("Library General Public", "LGPL"), ["2.0"]),
    ("AGPL", _gnu("Affero General Public", "AGPL"), ["3.0"]),
    ("GFDL", _gnu("Free Documentation", "GFDL") + ["GNU FDL"], ["1.1", "1.2", "1.3"]),
    ("MPL", ["Mozilla Public License", "MPL"], ["1.0", "1.1", "2.0"]),
    ("EPL", ["Eclipse Public License", "EPL"], ["1.0", "2.0"]),
    ("Artistic", ["Artistic License", "Artistic"], ["1.0", "2.0"]),
    ("BSL", ["Boost Software License", "Boost"], ["1.0"]),
]
_CREATIVE_COMMONS = {"BY": "Attribution", "SA": "ShareAlike", "NC": "NonCommercial", "ND": "NoDerivatives"}
_NAMES = {
    "MIT": ["MIT", "MIT License", "Expat License"], "ISC": ["ISC", "ISC License"],
    "0BSD": ["0BSD", "BSD Zero Clause License", "Zero-Clause BSD License"],
    "BSD-2-Clause": ["BSD 2-Clause", "BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause", "BSD 3-Clause License", "3-Clause BSD License", "New BSD License",
                     "Modified BSD License", "Revised BSD License"],
    "CC0-1.0": ["CC0", "CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero", "Creative Commons CC0 1.0 Universal"],
    "Unlicense": ["Unlicense"], "Zlib": ["zlib License"],
}


def _notices() -> list[tuple[str, str]]:
    names = [(licence, name) for licence, own in _NAMES.items() for name in own]
    names += [(f"{short}-{version}", name) for short, own, versions in _VERSIONED
              for version in versions for name in _versions(own, version)]
    for terms in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
        words = "-".join(_CREATIVE_COMMONS[term] for term in terms.split("-"))
        spelled = [f"CC {terms}", *[f"Creative Commons {w}" for w in (words, words.replace("eA", "e A").replace(
            "nC", "n-C").replace("oD", "o D"))]]
        names += [(f"CC-{terms}-{version}", f"{name} {version}{end}") for version in ("1.0", "2.0", "2.5", "3.0", "4.0")
                  for name in spelled for end in ("", " License", " International", " International License",
                                                  " Unported", " Unported License", " Generic License")]
    return [(licence, f"Licensed under the {name}.") for licence, name in names]


LICENCE_TEXTS = [
    *[(licence, form) for licence, text in _SHORT_TEXTS for form in _short_forms(licence, text)],
    *[(path.name.removesuffix(".txt"), form)
      for path in sorted(files(__package__).joinpath("licences").iterdir(), key=lambda path: path.name)
      for form in _forms(path.read_text(encoding="utf-8"))],
    *_notices(),
]

# Spellings that count as equal in a licence text: the second stands for the first.
EQUIVALENT_SPELLINGS = [
    ("licence", "license"), ("licencing", "licensing"), ("https", "http"), ("sub-license", "sublicense"),
    ("non-infringement", "noninfringement"), ("organisation", "organization"), ("favour", "favor"),
    ("copyright owner", "copyright holder"), ("per cent", "percent"), ("merchantibility", "merchantability"),
]
