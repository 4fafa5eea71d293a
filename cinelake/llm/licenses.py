"""Find licence notices with a trained paragraph classifier.

A multinomial logistic regression on hashed pairs of neighbouring words names
a paragraph's licence family or none.  It looks at the pairs that licence
templates hold, so every line of a corpus can teach it what no licence looks
like: lines with the same pairs are one example that weighs as much as they
all.  A prediction counts only above a calibrated probability, and is
confirmed by comparison with the family's templates.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake import session
from cinelake.llm.columns import let


def _gnu(name: str, version: str, work: str = "program") -> list[str]:
    """The three paragraphs of a GNU licence's standard notice."""
    return [
        f"This {work} is free software: you can redistribute it and/or modify it under the terms of the {name} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.",
        f"This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details.",
        f"You should have received a copy of the {name} along with this {work}. If not, see <https://www.gnu.org/licenses/>.",
    ]


def _creative_commons(name: str, code: str) -> list[str]:
    return [f"Licensed under CC {code.upper()} 4.0.", f"This work is licensed under a Creative Commons {name} 4.0 International License.",
            f"This work is licensed under the Creative Commons {name} 4.0 International License. To view a copy of this license, visit http://creativecommons.org/licenses/{code}/4.0/ or send a letter to Creative Commons, PO Box 1866, Mountain View, CA 94042, USA."]


#: Short licence notices in their usual wordings, and the paragraphs of the standard ones, by family.
TEMPLATES = {
    "agpl": ["This program is licensed under the GNU Affero General Public License, version 3.",
             "Licensed under the AGPL v3 or later.", *_gnu("GNU Affero General Public License", "3")],
    "apache": ["Licensed under the Apache License, Version 2.0.",
               "Distributed under the terms of the Apache 2.0 license.",
               "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
               "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License."],
    "bsd": ["Released under the BSD 3-Clause License.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
            "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
            "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
            "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
            "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."],
    "cc0": ["To the extent possible under law, the author has waived all copyright and related rights to this work.",
            "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
            "Dedicated to the public domain under CC0 1.0."],
    "cc-by": _creative_commons("Attribution", "by"),
    "cc-by-nc": _creative_commons("Attribution-NonCommercial", "by-nc"),
    "cc-by-sa": _creative_commons("Attribution-ShareAlike", "by-sa"),
    "gpl": ["This work is licensed under the GNU General Public License, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License.",
            "Licensed under the GPL v2 or later.", *_gnu("GNU General Public License", "3")],
    "lgpl": ["This library is licensed under the GNU Lesser General Public License, version 2.1.", "Licensed under the LGPL v3.",
             *_gnu("GNU Lesser General Public License", "2.1", "library")],
    "mit": ["Released under the MIT License.", "Licensed under the MIT license.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
            "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
            "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "Licensed under the MPL 2.0.",
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."],
}
FAMILIES = tuple(TEMPLATES)
#: Slots of the hashed pairs.
FEATURES = 1 << 14
#: Part of the paragraphs without a licence that may still get one before confirmation.
FALSE_ALARMS = 0.0005
#: A confirmed paragraph holds at least this part of one template's n-grams, or has this part of its own in one.
CONFIRMED_FROM = 0.6
#: Long paragraphs are classified in pieces of so many words, which overlap.
PIECE_WORDS, OVERLAP_WORDS = 120, 30
#: Words of a template that a line of wrapped text holds, about.
WRAPPED_WORDS = 12
#: Words and pairs of words that a notice and its template have in common at least.
LEAST_SHARED = 7
#: Chance of its family that a confirmed notice has at least.
LEAST_FAMILY = 0.5
#: A line resembles a template only with so many of the templates' pairs.
LEAST_PAIRS = 3
#: Each template is shown amid so many of the corpus' most frequent sets of pairs.
SURROUNDINGS = 30
#: Steps between 0 and 1 in which chances of a licence are counted.
CHANCE_STEPS = 10_000


def paragraphs(docs: DataFrame) -> DataFrame:
    """One row per line of text with a word in it: doc_id, paragraph (from 0), its text and its words."""
    lines = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.posexplode(F.split(F.col("text").cast("string"), "\n")).alias("paragraph", "line"))
    return lines.where(F.col("line").rlike(r"[\p{L}\p{N}]")).withColumn("words", _words(F.col("line")))


def _words(line: Column) -> Column:
    return F.filter(F.split(F.lower(line), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _pieces(words: str, size: int = PIECE_WORDS, overlap: int = OVERLAP_WORDS) -> Column:
    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - overlap - 1, F.lit(0)), F.lit(size - overlap))
    return F.explode(F.transform(starts, lambda start: F.slice(words, start + 1, F.lit(size))))


def _pairs(own: Column) -> Column:
    return F.transform(F.slice(own, 2, F.greatest(F.size(own) - 1, F.lit(0))), lambda w, i: F.concat(F.get(own, i), F.lit(" "), w))


def _terms(words: str) -> Column:
    """Words and pairs of neighbours."""
    return let(F.col(words), lambda own: F.concat(own, _pairs(own)))


def _template_pairs(words: str) -> Column:
    """The pairs of neighbours that some template holds, once each and in order."""
    known = sorted({term for lines in TEMPLATES.values() for line in lines for term in _terms_of(line) if " " in term})
    return F.array_sort(F.array_distinct(F.filter(let(F.col(words), _pairs), lambda pair: pair.isin(known))))


def _hashed(rows: DataFrame) -> DataFrame:
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="pairs", outputCol="features").transform(rows)


def _templates(spark: SparkSession) -> DataFrame:
    rows = [(family, line) for family, lines in TEMPLATES.items() for line in lines]
    return spark.createDataFrame(rows, "family string, line string").withColumn("words", _words(F.col("line")))


def _closest(terms: str | Column, family: str | None = None) -> Column:
    """How far ``terms`` and one template (of the given family) agree at best, 0 to 1.

    That is the part of the template that is in ``terms``, as in a notice
    amid other text, or the part of ``terms`` that is in the template, as in
    one line of a wrapped notice.  Fewer than ``LEAST_SHARED`` terms in common,
    as in "the license", say nothing.
    """
    def shares(own: Column) -> Column:
        found = []
        for name, lines in TEMPLATES.items():
            for line in lines:
                whole = _terms_of(line)
                common = F.size(F.array_intersect(own, F.array(*map(F.lit, whole))))
                share = F.when(common >= LEAST_SHARED, common / F.least(F.size(own), F.lit(len(whole))))
                found.append(share if family is None else F.when(F.col(family) == name, share))
        return F.coalesce(F.greatest(*found), F.lit(0.0))

    return let(F.array_distinct(terms), shares)


def _terms_of(line: str) -> list[str]:
    words = "".join(c.lower() if c.isalnum() else " " for c in line).split()
    return sorted({*words, *(f"{a} {b}" for a, b in zip(words, words[1:]))})


def _ordinary_lines(docs: DataFrame) -> DataFrame:
    """Every set of template pairs that lines of ``docs`` have, and how many do: pairs, lines.

    Long lines count piece by piece.  Those that resemble or hold a template are left out.
    """
    pieces = paragraphs(docs).select(_pieces("words").alias("words"))
    resembles = lambda pairs: F.when(F.size(pairs) >= LEAST_PAIRS, _closest(_terms("words"))).otherwise(0.0) >= 0.4
    ordinary = let(_template_pairs("words"), lambda pairs: F.when(~resembles(pairs), pairs))
    # Counting the pairs leaves null ones out; a filter on them would compute them twice.
    return pieces.select(ordinary.alias("pairs")).groupBy("pairs").agg(F.count("pairs").alias("lines")).where("lines > 0")


def train_classifier(docs: DataFrame) -> tuple[LogisticRegressionModel, float]:
    """Learn the families from their templates, and none from all lines of ``docs``.

    Each template is also shown with any one word missing, wrapped into short
    lines, and amid the pairs that lines of ``docs`` have most often.  Lines
    that resemble or hold a template are no example of none; all others
    together weigh as much as the templates.  Returns the model and the least
    probability that a licence must have: all but ``FALSE_ALARMS`` of the
    lines without a licence stay below it.
    """
    whole = _templates(docs.sparkSession)
    left_out = F.explode(F.sequence(F.lit(-1), F.size("words") - 1))
    shown = whole.withColumn("out", left_out).withColumn("words", F.filter("words", lambda w, i: i != F.col("out")))
    number = F.array_position(F.array(*map(F.lit, FAMILIES)), F.col("family"))
    wrapped = whole.where(F.size("words") > 2 * WRAPPED_WORDS).withColumn("words", _pieces("words", WRAPPED_WORDS, WRAPPED_WORDS // 2))

    session.checkpoint_dir(docs.sparkSession)
    others = _ordinary_lines(docs).checkpoint()
    around = others.where(F.size("pairs") > 0).orderBy(F.desc("lines"), "pairs").limit(SURROUNDINGS).select(F.col("pairs").alias("around"))
    paired = shown.unionByName(wrapped, allowMissingColumns=True).where(F.size("words") > 1).select("family", _template_pairs("words").alias("pairs"))
    surrounded = whole.select("family", _template_pairs("words").alias("pairs")).crossJoin(around).select("family", F.array_union("pairs", "around").alias("pairs"))
    known = paired.unionByName(surrounded).select("pairs", number.cast("double").alias("label"), F.lit(1.0).alias("weight")).checkpoint()

    each = known.count() / max(others.agg(F.sum("lines")).first()[0] or 0, 1)
    none = others.select("pairs", F.lit(0.0).alias("label"), (F.col("lines") * each).alias("weight"))
    learner = LogisticRegression(family="multinomial", maxIter=25, regParam=0.0005, standardization=False, weightCol="weight")
    model = learner.fit(_hashed(known.unionByName(none)))
    chance = 1 - F.get(vector_to_array("probability"), F.lit(0))
    alarms = model.transform(_hashed(others)).groupBy((F.ceil(chance * CHANCE_STEPS) / CHANCE_STEPS).alias("chance")).agg(F.sum("lines").alias("lines"))
    bound = alarms.agg(F.percentile("chance", 1 - FALSE_ALARMS, F.col("lines"))).first()[0]
    return model, max(0.5, bound or 0.0)


def find_licenses(docs: DataFrame, model: LogisticRegressionModel, least: float) -> DataFrame:
    """Every paragraph of ``docs`` that the classifier takes for a licence notice.

    Returns doc_id, paragraph (line number from 0), family, probability,
    template_share (how far it agrees with the closest template of the family)
    and confirmed (it agrees, and the family itself is likely).  Documents without a notice, and null or empty texts, give
    no rows; repeated rows give theirs again.  Other columns are ignored.
    """
    chances = vector_to_array("probability")
    pieces = paragraphs(docs).withColumn("line", F.monotonically_increasing_id()).select("doc_id", "paragraph", "line", _pieces("words").alias("words"))
    scored = model.transform(_hashed(pieces.withColumn("pairs", _template_pairs("words")))).select("doc_id", "paragraph", "line", "words", chances.alias("chances"))
    any_license = 1 - F.get("chances", F.lit(0))
    found = scored.where(any_license >= least).groupBy("line", "doc_id", "paragraph")
    found = found.agg(F.max_by("chances", any_license).alias("chances"), F.flatten(F.collect_list(_terms("words"))).alias("terms"))
    families = F.slice("chances", 2, len(FAMILIES))
    best = F.array_position(families, F.array_max(families)).cast("int")
    named = found.withColumn("family", F.element_at(F.array(*map(F.lit, FAMILIES)), best)).withColumn("probability", F.array_max(families))
    compared = named.withColumn("template_share", _closest("terms", "family"))
    confirmed = (F.col("template_share") >= CONFIRMED_FROM) & (F.col("probability") >= LEAST_FAMILY)
    return compared.select("doc_id", "paragraph", "family", "probability", "template_share", confirmed.alias("confirmed"))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices in the whole ``documents`` table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return find_licenses(docs, *train_classifier(docs))
