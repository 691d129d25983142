"""BM25 indexing of benchmark items and the rules for detecting leaks.

Questions and answers are indexed separately, in *parts* of up to :data:`PART_WORDS` words. Index terms are word
bigrams, or character bigrams in scripts without spaces; a single-word part is indexed as a unigram. Each part has its
own threshold: a lower bound on the score of any passage that overlaps it enough to count as a leak. Retrieval therefore
finds every leak that a brute-force check would.
"""

from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelbook.llm.corpus import store, valid_utf8_text
from funnelbook.llm.words import Words, split_unspaced_scripts, split_terms

PART_WORDS = 64

# Standard BM25 parameters.
_K1, _B = 1.2, 0.75
_ROUNDING_TOLERANCE = 1e-9


def tokenize_words(texts: pa.Array) -> Words:
    """Tokenize items or documents, ignoring case and punctuation. Each Chinese or Thai character is one word."""
    return split_unspaced_scripts(split_terms(texts))


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for deciding whether a benchmark item has leaked into a document.

    Attributes:
        phrase_words: N-gram size. A word of an item overlaps if it is in an n-gram that also occurs in a passage.
        min_overlap: An item has leaked if both its question and its answer reach this overlap ratio.
        question_alone: An item has also leaked if its question alone reaches this overlap ratio, unless the question
            is short and has an answer.
        short_words: Text with fewer words is considered short and may occur in any document by chance. The question
            and answer of a short item must therefore each match in full.
    """

    phrase_words: int = 3
    min_overlap: float = 0.5
    question_alone: float = 0.8
    short_words: int = 5

    def __post_init__(self) -> None:
        if self.phrase_words < 2 or min(self.min_overlap, self.question_alone) <= 0:
            raise ValueError(
                "a phrase has two words or more, and a leak needs some overlap"
            )

    def judge(
        self, question: list[str], answer: list[str], passages: list[str]
    ) -> tuple[float, float, bool]:
        """Return the question overlap, answer overlap and leak flag, given passages of space-delimited words."""
        ngram_size = (
            self.phrase_words
            if len(question) + len(answer) >= self.short_words
            else self.short_words
        )
        question_overlap = _overlap_ratio(question, ngram_size, passages)
        answer_overlap = _overlap_ratio(answer, ngram_size, passages)
        question_suffices = len(question) >= self.short_words or not answer
        question_leaked = question_suffices and question_overlap >= self.question_alone
        return (
            question_overlap,
            answer_overlap,
            question_leaked
            or min(question_overlap, answer_overlap) >= self.min_overlap,
        )


def _overlap_ratio(words: list[str], ngram_size: int, passages: list[str]) -> float:
    """Return the fraction of words covered by matching n-grams, using the best-matching passage for each part."""
    num_parts = -(-len(words) // PART_WORDS)
    covered = 0
    for start, stop in pairwise(
        len(words) * i // max(num_parts, 1) for i in range(num_parts + 1)
    ):
        length = min(ngram_size, stop - start)
        ngrams = {
            pos: f" {' '.join(words[pos : pos + length])} "
            for pos in range(start, stop - length + 1)
        }
        matches = (
            [pos for pos, ngram in ngrams.items() if ngram in passage]
            for passage in passages
        )
        covered += max(
            len({pos + offset for pos in positions for offset in range(length)})
            for positions in matches
        )
    return covered / max(len(words), 1)


def prepare_benchmark_items(benchmark: DataFrame, rules: LeakRules) -> DataFrame:
    """Tokenize, deduplicate and materialize the items that have at least one word.

    Returns a surrogate key ``item`` along with ``item_id``, ``question`` and ``answer``.
    """

    @F.arrow_udf("array<string>")
    def tokenize(texts: pa.Array) -> pa.Array:
        return tokenize_words(texts).to_arrow()

    if "text" in benchmark.columns:
        items = benchmark.select("item_id", tokenize(valid_utf8_text()).alias("words"))
        is_short = F.size("words") < rules.short_words
        items = items.withColumn(
            "asked",
            F.ceil(F.size("words") * F.when(is_short, 1).otherwise(0.75)).cast("int"),
        )
    else:
        items = benchmark.select(
            "item_id",
            *(
                tokenize(valid_utf8_text(name)).alias(name)
                for name in ("question", "answer")
            ),
        )
        question_length_expr = (
            "if(size(question) > 0, size(question), size(answer)) AS asked"
        )
        items = items.selectExpr(
            "item_id", "concat(question, answer) AS words", question_length_expr
        )
    split_exprs = (
        "slice(words, 1, asked) AS question",
        "slice(words, asked + 1, size(words)) AS answer",
    )
    items = items.filter("asked > 0").selectExpr(
        "bigint(item_id) AS item_id", *split_exprs
    )
    return store(items.distinct().withColumn("item", F.monotonically_increasing_id()))


def _parts(items: DataFrame, rules: LeakRules) -> DataFrame:
    """Return each part's ``terms`` and the minimum number of them (``certain``) that a leaking passage must contain.

    Short answers are not indexed: they are not evidence on their own, and the leak is found through the question.
    """
    answer = F.when(F.size("answer") >= rules.short_words, F.col("answer"))
    sides = items.select(
        "item", F.posexplode(F.array("question", answer)).alias("side", "words")
    )
    num_parts = f"int(ceil(size(words) / {PART_WORDS}))"
    start, stop = (
        f"int(bigint(size(words)) * {part_idx} div {num_parts})"
        for part_idx in ("number", "(number + 1)")
    )
    parts = (
        sides.filter("size(words) > 0")
        .selectExpr("*", f"explode(sequence(0, {num_parts} - 1)) AS number")
        .selectExpr(
            "item",
            "2 * number + side AS part",
            f"slice(words, {start} + 1, {stop} - {start}) AS words",
        )
    )
    positions = F.sequence(F.lit(1), F.greatest(F.size("words") - 1, F.lit(1)))
    terms = F.transform(positions, lambda pos: F.slice("words", pos, 2))
    # Overlapping words form runs at least one n-gram long, and a run of k words contains k - 1 bigrams.
    ngram_size = F.least(F.size("words"), F.lit(rules.phrase_words))
    min_ratio = min(rules.min_overlap, rules.question_alone)
    min_covered = F.greatest(
        F.ceil(F.size("words") * min_ratio - _ROUNDING_TOLERANCE), ngram_size
    )
    min_terms = F.greatest(
        min_covered - F.floor(min_covered / ngram_size), F.lit(1)
    ).cast("int")
    return parts.select(
        "item",
        "part",
        terms.alias("terms"),
        F.size(terms).alias("length"),
        min_terms.alias("certain"),
    )


def build_item_postings(items: DataFrame, rules: LeakRules) -> DataFrame:
    """Build and materialize BM25 postings: ``item``, ``part``, ``term``, ``impact`` and ``threshold``.

    Impacts and thresholds are normalized by the part's score against itself.
    """
    parts = _parts(items, rules)
    num_parts, mean_length = parts.agg(F.count("*"), F.avg("length")).first()
    postings = (
        parts.withColumn("term", F.explode("terms"))
        .groupBy("item", "part", "length", "certain", "term")
        .count()
    )
    doc_freqs = postings.groupBy("term").agg(F.count("*").alias("holders"))
    idf = F.log(1 + (num_parts - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    length_norm = _K1 * (1 - _B + _B * F.col("length") / mean_length)
    weight = idf * F.col("count") * (_K1 + 1) / (F.col("count") + length_norm)
    part_window = Window.partitionBy("item", "part")
    weighted = postings.join(doc_freqs, "term").withColumn(
        "impact", weight / F.sum(weight).over(part_window)
    )

    occurrence_impacts = F.flatten(
        F.collect_list(F.expr("array_repeat(impact / count, int(count))")).over(
            part_window
        )
    )
    lowest_impacts = F.slice(F.sort_array(occurrence_impacts), 1, F.col("certain"))
    threshold = F.aggregate(
        lowest_impacts, F.lit(0.0), lambda acc, impact: acc + impact
    ) * (1 - _ROUNDING_TOLERANCE)
    return store(
        weighted.select("item", "part", "term", "impact", threshold.alias("threshold"))
    )
