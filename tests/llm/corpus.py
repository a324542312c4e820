"""Small test corpora. All texts are synthetic, and many are edge cases or deliberately malformed."""

from collections.abc import Iterable, Sequence
from itertools import accumulate
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.sources.tables import create_local_table

DOCUMENT_COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
_SYLLABLES = "ka lo mi ne ru ta ve so di pu ä re".split()
VOCABULARY = [
    a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ["", *_SYLLABLES]
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(5, len(VOCABULARY) + 5)))
# Names that the operators use for output or temporary columns.
CONFLICTING_COLUMN_NAMES = """
    fingerprint component_id is_first shard slot size law ids decoded n_tokens start length sequence_id offset position
    batch signature n_words kept base_failed score predicted passages label toxic quality features key row count
    group fences host part weight fold _computed _row _places _cut _group _fences _slice _before _key _salt
""".split()


def prose(seed: int, words: int = 120) -> str:
    """Generate deterministic text from Zipf-distributed synthetic words, with up to three sentences per line."""
    sampled_words = Random(seed).choices(
        VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=words
    )
    sentences = [
        " ".join(sampled_words[start : start + 12]).capitalize() + "."
        for start in range(0, words, 12)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\f\r ",
    "one",
    "Three short Words",
    "  padded  twice   over    and" + " " * 37 + "again  ",
    "lines\n\nand\r\nblank  \n\n  lines\n",
    "no break spaces 　 \u0085 \x1c here  too",
    "İstanbul ÄÖÜ ǅ ß Σίσυφος",
    "漢字かな交じり文 😀😀 👩‍👩‍👧 𝔘𝔫𝔨",
    "it's 'quoted' don't 1,234.50 a_b x'll",
    "<s> </s> <unk> <0x41> text<|endoftext|> more",
    "nul\x00byte and ▁marker ▁",
    "a" * 5_000,
    prose(0, 70_000),
]


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    texts = list(texts)
    rows = [
        (doc_id, text, "xx", "web", len(text or ""))
        for doc_id, text in zip(ids or range(len(texts)), texts)
    ]
    return create_local_table(spark, rows, DOCUMENT_COLUMNS)


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering `EDGE_CASE_TEXTS`, a duplicate row, a duplicate id, extreme ids and nulls in every column."""
    rows = [
        (doc_id, text, "xx", "web", len(text or ""))
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(100, prose(100), "xx", "web", 700)] * 2
    rows += [(101, prose(101), None, "web", None), (101, prose(102), "xx", None, -1)]
    rows += [
        (None, prose(103), "xx", "web", 700),
        (None, prose(104), "xx", "web", 700),
        (None,) * 5,
    ]
    return rows + [
        (-(2**63), prose(105), "", "", 2**63 - 1),
        (2**63 - 1, prose(105), "xx", "web", 700),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in [*CONFLICTING_COLUMN_NAMES, "dotted.name"]}
    )


def sorted_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
