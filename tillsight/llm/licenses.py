"""Finding license texts and references in documents by diagonal voting.

Every run of three words of a document is hashed and joined to the places where
the license templates have the same run.  A match of word ``p`` with template word
``t`` votes for the diagonal ``p - t``.  A template that stands in the document
collects its votes on one diagonal, or on neighbouring ones if words were added or
left out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillsight.functions.sizing import broadcast_if_small

#: Words per hashed run, the length of the shortest template.
RUN = 3
#: Diagonals up to so many words apart belong to one occurrence.
MAX_SHIFT = 5
#: Runs of a license text that must stand together, and how many of those between the first and last.
MIN_RUNS, MIN_DENSITY = 12, 0.5
#: References that count only word for word: label and phrase.
REFERENCES = (("mit", "under the mit license"), ("apache-2", "apache license version 2"), ("cc-by-nc", "cc by nc"))
#: License texts and notices: label and words, as published with the licenses.
TEXTS = (
    ("mit", """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
        persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
        this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS
        PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
        MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
        HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
        ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("bsd", """
        Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
        conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
        this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
        distribution. 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
        promote products derived from this software without specific prior written permission. THIS SOFTWARE IS PROVIDED BY THE
        COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
        IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE
        COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
        DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR
        BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT
        (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
        POSSIBILITY OF SUCH DAMAGE."""),
    ("apache-2", """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
        License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by
        applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
        WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
        governing permissions and limitations under the License."""),
    ("gpl", """
        This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
        License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later
        version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
        implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more
        details. You should have received a copy of the GNU General Public License along with this program. If not, see
        <https://www.gnu.org/licenses/>."""),
    ("mpl-2", """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
        distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
)
#: Everything in ASCII but digits and lower-case letters separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The words of the text, A-Z in lower case."""
    return F.array_remove(F.split(F.lower(text), SEPARATORS), "")


def _runs(word_list: Column) -> Column:
    """A hash for the run of words that starts at each word."""
    return F.transform(word_list, lambda word, i: F.xxhash64(word, *[F.get(word_list, i + k) for k in range(1, RUN)]))


def _template_places(spark: SparkSession, templates: list[tuple[str, str]]) -> DataFrame:
    """(template, run, place, n_runs) for every run of words of every template."""
    rows = F.explode(F.array(*[F.struct(F.lit(i).alias("template"), F.lit(text).alias("text")) for i, (_, text) in enumerate(templates)]))
    split = spark.range(1).select(rows.alias("t")).select("t.template", words(F.col("t.text")).alias("words"))
    runs = F.slice(_runs(F.col("words")), 1, F.size("words") - (RUN - 1))
    return split.select("template", (F.size("words") - (RUN - 1)).alias("n_runs"), F.posexplode(runs).alias("place", "run"))


def find_licenses(documents: DataFrame, license_texts: Sequence[tuple[str, str]] = TEXTS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``n_words`` and ``matches``.

    ``matches`` lists (first, last, label, is_reference, coverage): the words from 0
    between which a template stands and the share of its runs found there.
    References must match whole.  Of the (label, text) in ``license_texts``, any part
    counts that is long enough: ``MIN_RUNS`` runs of words, with few words between that
    the license doesn't have.

    A null text counts as empty; documents without a match have an empty list.  Rows
    that share an id share their matches.  Other columns are left out.
    """
    texts = documents.select(F.col(id_column).alias("doc_id"), words(F.coalesce(F.col(text_column), F.lit(""))).alias("words"))
    templates = [*REFERENCES, *license_texts]
    labels = F.array(*[F.lit(label) for label, _ in templates])
    places = texts.select("doc_id", F.posexplode(_runs(F.col("words"))).alias("position", "run"))
    votes = places.join(broadcast_if_small(_template_places(documents.sparkSession, templates)), "run").withColumn("diagonal", F.col("position") - F.col("place"))
    diagonals = votes.groupBy("doc_id", "template", "n_runs", "diagonal").agg(
        F.countDistinct("place").alias("n_votes"), F.min("position").alias("first"), F.max("position").alias("last")
    )
    is_reference = F.col("template") < len(REFERENCES)
    along = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    # Neighbouring diagonals of a text are one occurrence; references stay on their own.
    apart = is_reference | (F.col("diagonal") - F.lag("diagonal", 1, -(1 << 30)).over(along) > MAX_SHIFT)
    found = (
        diagonals.withColumn("begins", apart.cast("int"))
        .withColumn("group", F.sum("begins").over(along))
        .groupBy("doc_id", "template", "n_runs", "group")
        .agg(F.sum("n_votes").alias("n_votes"), F.min("first").alias("first"), F.max("last").alias("last"))
    )
    coverage = F.least(F.lit(1.0), F.col("n_votes") / F.col("n_runs"))
    together = (F.col("n_votes") >= MIN_RUNS) & (F.col("n_votes") >= MIN_DENSITY * (F.col("last") - F.col("first") + 1))
    verified = found.where(F.when(is_reference, coverage >= 1.0).otherwise(together))
    match = F.struct("first", (F.col("last") + (RUN - 1)).alias("last"), F.get(labels, F.col("template")).alias("label"), is_reference.alias("is_reference"), coverage.alias("coverage"))
    matches = verified.groupBy("doc_id").agg(F.sort_array(F.collect_list(match)).alias("matches"))
    none = F.array().cast(matches.schema["matches"].dataType)
    return texts.select("doc_id", F.size("words").cast("long").alias("n_words")).join(matches, "doc_id", "left").select(F.col("doc_id").alias(id_column), "n_words", F.coalesce("matches", none).alias("matches"))
