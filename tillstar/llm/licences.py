"""Licence texts, file headers and short notices in texts, found by the Dice coefficient of word pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.tables import column

_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT
SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES
(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY
OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions
are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
documentation and/or other materials provided with the distribution."""

_GNU = """is free software: you can redistribute it and/or modify it under the terms of the GNU {0} as published by the Free Software Foundation,
either version 3 of the License, or (at your option) any later version. This program is distributed in the hope that it will be useful, but
WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} for more
details. You should have received a copy of the GNU {0} along with this program. If not, see <https://www.gnu.org/licenses/>."""

#: Licence texts, file headers and notices as projects write them, by the licence's SPDX identifier.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files
(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY
CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided
that the above copyright notice and this permission notice appear in all copies."""),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License."""),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either
express or implied. See the License for the specific language governing permissions and limitations under the License."""),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("GPL-3.0", "This program " + _GNU.format("General Public License")),
    ("AGPL-3.0", "This program " + _GNU.format("Affero General Public License")),
    ("LGPL-3.0", "This library " + _GNU.format("Lesser General Public License")),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with
this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD-2-Clause", f"{_BSD} {_DISCLAIMER}"),
    ("BSD-3-Clause", f"""{_BSD} 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission. {_DISCLAIMER}"""),
]

#: A passage ends where more word pairs in a row than this are not the notice's.
WIDEST_GAP = 8


def _words(text: Column) -> Column:
    """The words of ``text``, lower-cased and without punctuation; none gives one empty word."""
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def _adjacent(items: Column, pair) -> Column:
    """An array of one: ``pair`` of each item and the next one.  Inside it, ``items`` are made once."""
    return F.transform(F.array(items), lambda w: F.zip_with(F.slice(w, 1, F.greatest(F.size(w) - 1, F.lit(0))), F.slice(w, 2, F.size(w)), pair))


def _joined(a: Column, b: Column) -> Column:
    return F.concat_ws(" ", a, b)


def _lined_pairs(text: Column) -> Column:
    """An array of one: all pairs of adjacent words of ``text``, across its lines, with the lines of both words."""
    lines = F.transform(F.split(text, "\n"), lambda t, n: F.transform(
        F.filter(_words(t), lambda w: w != ""), lambda w: F.struct((n + 1).alias("line"), w.alias("word"))))
    return _adjacent(F.flatten(lines), lambda a, b: F.struct(a["line"].alias("line"), b["line"].alias("last_line"), _joined(a["word"], b["word"]).alias("pair")))


def _template_pairs(docs: DataFrame, notices: list[tuple[str, str]], least: float) -> list[tuple]:
    """(notice, licence, size, pair, place, telling) of each distinct word pair of each notice.

    ``place`` is where a pair stands that occurs once.  A passage that reaches ``least`` lacks at most
    1 - least / (2 - least) of the pairs, so it has one of any set larger than that: the longest pairs, which
    few other texts hold, are ``telling``.
    """
    rows = docs.sparkSession.createDataFrame([(n, *t) for n, t in enumerate(notices)], "notice int, licence string, text string")
    out = []
    for r in rows.select("notice", "licence", _adjacent(_words(F.col("text")), _joined)[0].alias("pairs")).collect():
        distinct = sorted(set(r["pairs"]), key=lambda p: (-len(p), p))
        telling = int(len(distinct) * (1 - least / (2 - least)) + 1e-9) + 1
        out += [(r["notice"], r["licence"], len(distinct), p, r["pairs"].index(p) if r["pairs"].count(p) == 1 else None, i < telling)
                for i, p in enumerate(distinct)]
    return out


def licence_notices(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, least: float = 0.8, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """The passages of all texts that read like a licence text, header or notice, however their lines are broken.

    A passage and a notice with a and b distinct pairs of adjacent words, c of them common, have the Dice coefficient
    2c / (a + b).  Only texts with a telling pair of a notice are searched for it.  There, the notice's pairs form runs, which
    end at :data:`WIDEST_GAP` or half the notice's size in other pairs, or where the notice starts anew.  Of each run, the passage is the
    stretch with the highest 2 * (common pairs) - ``least`` * (all pairs): if any stretch reaches ``least``, this one does.
    Other pairs that repeat within a passage count each time.

    Returns ``id_col``, ``line`` and ``last_line`` (from 1), ``licence`` and ``dice`` of each passage that reaches ``least``.  Of
    passages that share words, the one with most common pairs stays (of equals, the most alike, then the last by name).
    Null and empty texts have none; repeated rows are each searched.
    """
    spark = docs.sparkSession
    known = _template_pairs(docs, notices, least)
    pairs = F.broadcast(spark.createDataFrame(known, "notice int, licence string, size int, pair string, place int, telling boolean").drop("telling"))
    telling = {n: [k[3] for k in known if k[0] == n and k[5]] for n in sorted({k[0] for k in known})}
    any_telling = F.array(*map(F.lit, sorted({p for ps in telling.values() for p in ps})))
    templates = F.array(*(F.struct(F.lit(n).alias("notice"), F.array(*map(F.lit, ps)).alias("pairs")) for n, ps in telling.items()))

    rows = docs.select(column(id_col).alias("id"), column(text_col).alias("text"), F.monotonically_increasing_id().alias("row"))
    searched = rows.select("*", F.explode(F.filter(_adjacent(_words(F.col("text")), _joined), lambda p: F.arrays_overlap(p, any_telling))).alias("held"))
    likely = searched.select("id", "row", "text", F.filter(templates, lambda t: F.arrays_overlap(t["pairs"], "held"))["notice"].alias("likely"))
    lined = likely.select("id", "row", "likely", F.explode(_lined_pairs(F.col("text"))).alias("all"))
    placed = lined.select("id", "row", "likely", F.posexplode("all").alias("at", "found")).select("id", "row", "likely", "at", "found.*")
    hits = placed.join(pairs, "pair").where(F.array_contains("likely", F.col("notice"))).drop("likely").repartition("row")

    order = Window.partitionBy("row", "notice").orderBy("at")
    gap = F.col("at") - F.lag("at").over(order) - 1
    before = F.last("place", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    half = F.col("size") / 2
    starts = F.coalesce(gap > F.least(F.lit(WIDEST_GAP), half), F.lit(False)) | F.coalesce(F.col("place") + half < before, F.lit(False))
    runs = hits.withColumn("starts", starts.cast("int")).withColumn("run", F.sum("starts").over(order))

    inside = Window.partitionBy("row", "notice", "run").orderBy("at")
    nth = F.row_number().over(inside)
    scored = runs.withColumn("before", 2 * (nth - 1) - least * F.col("at")).withColumn(
        "first", F.min(F.struct("before", "at", "line")).over(inside)).withColumn("score", 2 * nth - least * (F.col("at") + 1) - F.col("first.before"))
    found = scored.groupBy("row", "notice", "run").agg(
        F.first("id").alias("id"), F.first("licence").alias("licence"), F.first("size").alias("size"), F.collect_list(F.struct("at", "pair")).alias("hits"),
        F.max(F.struct("score", F.col("first.at").alias("start"), "at", F.col("first.line").alias("line"), "last_line")).alias("best")).select("*", "best.*")
    common = F.filter("hits", lambda h: h["at"].between(F.col("start"), F.col("at")))
    counted = found.withColumn("common", F.size(F.array_distinct(common["pair"]))).withColumn(
        "others", F.col("at") - F.col("start") + 1 - F.size(common)).withColumn("dice", 2 * F.col("common") / (F.col("common") + F.col("others") + F.col("size")))

    along = Window.partitionBy("row").orderBy("start", "at", "notice")
    reached = F.max("at").over(along.rowsBetween(Window.unboundedPreceding, -1))
    apart = counted.where(F.col("dice") >= least).withColumn("apart", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
    best = apart.withColumn("place", F.sum("apart").over(along)).groupBy("row", "place").agg(
        F.max(F.struct("common", "dice", "licence", "line", "last_line", "id")).alias("best"))
    return best.select(F.col("best.id").alias(id_col), "best.line", "best.last_line", "best.licence", "best.dice")
