"""Licence scans with a suffix automaton over the words of licence texts.

The automaton holds every run of words of every template.  Reading a text word
by word through it gives, at each word, the longest run that ends there and also
stands in a template.  Long runs that follow each other in one template are
chained into a span; a span that covers most of the template names a licence.
The templates are the parts of whole licences, so that one clause is enough; the
spans of parts that follow each other are joined.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tallyworks.llm.batches import map_texts
from tallyworks.sources.tables import read_table

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

# Phrases that name a licence wherever they stand.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Whole texts of short licences, and the notices by which files name long ones.  Each line is a part that
# tells its licence by itself, also with some words changed.
NOTICES = {
    "mit": """\
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.
IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "bsd": """\
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.
IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.""",
    "isc": """\
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS.
IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    "zlib": """\
This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software.
Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:
The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not required.
Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.
This notice may not be removed or altered from any source distribution.""",
    "mpl": """\
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one at""",
    "gpl": """\
This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation,
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details.
You should have received a copy of the GNU General Public License along with this program.""",
    "apache": """\
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and limitations under the License.""",
    "cc0": """\
To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide.""",
    "cc-by-nc": "licensed under CC BY-NC 4.0",
}


class LicenceAutomaton:
    """Suffix automaton of several word sequences, with the places where each state's runs end."""

    def __init__(self, phrases: dict[str, str], notices: dict[str, str]):
        self.next, self.link, self.length = [{}], [-1], [0]
        parts = [(label, WORD.findall(part.encode().lower())) for label, text in notices.items()
                 for part in text.splitlines()]
        self.notices = [(label, len(words)) for label, words in parts]
        self.ends: list[set] = [set()]
        for number, (_, words) in enumerate(parts):
            self._add(words, number)
        for phrase in phrases:
            self._add(phrase.encode().split(), None)
        self.phrases: list[list] = [[] for _ in self.next]
        for phrase, label in phrases.items():
            state = 0
            for word in phrase.encode().split():
                state = self.next[state][word]
            self.phrases[state].append((len(phrase.split()), label))
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.phrases[state] = self.phrases[state] + self.phrases[self.link[state]]
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            self.ends[self.link[state]] |= self.ends[state]

    def _state(self, length: int, follow: dict, link: int) -> int:
        self.next.append(follow)
        self.length.append(length)
        self.link.append(link)
        self.ends.append(set())
        return len(self.next) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state of exactly the runs of ``state`` followed by ``word``, made if it is part of a larger one."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _add(self, words: list[bytes], number: int | None) -> None:
        last = 0
        for at, word in enumerate(words):
            if word in self.next[last]:
                last = self._split(last, word)
            else:
                new, state = self._state(self.length[last] + 1, {}, 0), last
                while state >= 0 and word not in self.next[state]:
                    self.next[state][word] = new
                    state = self.link[state]
                if state >= 0:
                    self.link[new] = self._split(state, word)
                last = new
            if number is not None:
                self.ends[last].add((number, at))

    def scan(self, text: str, least_run: int, most_gap: int, least_cover: float) -> tuple:
        """(words, phrase places as (start, label), spans as (label, first word, last word, cover))."""
        words = WORD.findall(text.encode().lower())
        places, runs = [], []
        state = length = 0
        follow, link, lengths = self.next, self.link, self.length
        for at, word in enumerate(words):
            if word not in follow[state]:
                if length >= least_run:
                    runs.append((at - 1, length, state))
                while state and word not in follow[state]:
                    state = link[state]
                    length = lengths[state]
                if word not in follow[state]:
                    continue
            state = follow[state][word]
            length += 1
            for size, label in self.phrases[state]:
                if size <= length:
                    places.append((at - size + 1, label))
        if length >= least_run:
            runs.append((len(words) - 1, length, state))
        return len(words), places, _joined(self._chain(runs, most_gap, least_cover), most_gap)

    def _chain(self, runs: list[tuple], most_gap: int, least_cover: float) -> list[tuple]:
        """(label, first word, last word, cover, covered words) of runs that keep a template's order, by first word."""
        open_chains: dict[int, list[int]] = {}
        done = []
        for end, length, state in runs:
            for number, place in sorted(self.ends[state]):
                chain = open_chains.get(number)
                fresh = min(length, place - chain[2], end - chain[1]) if chain else 0
                if fresh > 0 and end - length - chain[1] <= most_gap:
                    chain[1:] = [end, place, chain[3] + fresh]
                elif not chain or end - length >= chain[1] or length > chain[3]:
                    if chain:
                        done.append((number, chain))
                    open_chains[number] = [end - length + 1, end, place, length]
        done += open_chains.items()
        spans = [(self.notices[number][0], first, last, min(1.0, covered / self.notices[number][1]), covered)
                 for number, (first, last, _, covered) in done]
        return sorted((span for span in spans if span[3] >= least_cover), key=lambda span: span[1:3])


def _joined(spans: list[tuple], most_gap: int) -> list[tuple]:
    """(label, first word, last word, cover) of whole passages.

    Where two licences claim mostly the same words, the one that covers more of
    them has them, then the one covered more; parts of one licence are joined.
    """
    own: list[tuple] = []
    for span in spans:
        shared_words = own[-1][2] - span[1] + 1 if own else 0
        if own and 2 * shared_words > min(own[-1][2] - own[-1][1], span[2] - span[1]) + 1:
            own[-1] = max(own[-1], span, key=lambda one: (one[4], one[3]))
        else:
            own.append(span)
    passages: list[tuple] = []
    for label, first, last, cover, _ in own:
        if passages and passages[-1][0] == label and first - passages[-1][2] - 1 <= most_gap:
            _, first, end, best = passages.pop()
            last, cover = max(end, last), max(best, cover)
        passages.append((label, first, last, cover))
    return passages


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
                  least_run: int = 4, most_gap: int = 6, least_cover: float = 0.8) -> DataFrame:
    """Licence phrases and notices of every row of ``docs`` (doc_id, text), one row each.

    Words are runs of digits, letters and non-ASCII characters, A-Z lower-cased
    and counted from 0.  n_base, first_word and last_word tell of the phrases'
    places; labels has every licence found, spans the quoted passages as
    label:first word:last word.  ``notices`` gives each label its text, a part
    a line.  score is 1 for a phrase, else the largest covered share of a part.  Null and empty texts have no words and no
    labels; repeated rows give a row each.
    """
    automaton = LicenceAutomaton(phrases, notices)

    def columns(texts: list[str]) -> dict:
        found = [automaton.scan(text, least_run, most_gap, least_cover) for text in texts]
        names = [{label for _, label in places} for _, places, _ in found]
        return {
            "n_words": [n for n, _, _ in found],
            "n_base": [len(places) for _, places, _ in found],
            "first_word": _nullable(min((at for at, _ in places), default=None) for _, places, _ in found),
            "last_word": _nullable(max((at for at, _ in places), default=None) for _, places, _ in found),
            "base_labels": [",".join(sorted(own)) for own in names],
            "labels": [",".join(sorted(own | {span[0] for span in spans}))
                       for own, (_, _, spans) in zip(names, found)],
            "score": [1.0 if own else max((span[3] for span in spans), default=0.0)
                      for own, (_, _, spans) in zip(names, found)],
            "spans": [",".join(f"{label}:{first}:{last}" for label, first, last, _ in spans) for _, _, spans in found],
        }

    return map_texts(docs, columns, "n_words long, n_base long, first_word long, last_word long, base_labels string, "
                                    "labels string, score double, spans string")


def _nullable(values) -> pd.array:
    return pd.array(list(values), "Int64")


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Licences named or quoted in each document."""
    return scan_licenses(read_table(spark, tables, "documents", "doc_id", "text"))
