"""Small synthetic corpora for the tests."""

import random

import pyarrow as pa

# Extra input columns whose names deliberately collide with the operators' intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "hash key keys value row rank source segment bucket item ids score kept count labels host path "
    "rule verdict part block listed_id name shingle detections turn text_sha256"
).split()

SYLLABLES = {
    "aa": "ka ki ku ta to na no mi mo ra".split(),
    "bb": "sch ung ein ber lich ä pf tz ge ver".split(),
    "cc": "ли на ко ст ро ва ше ду жи мя".split(),
}


def random_text(seed, num_words, language="aa"):
    """Generate `num_words` random words in a synthetic language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def table(spark, rows, **types):
    """Build a three-partition DataFrame with the given Arrow types, plus conflicting columns."""
    columns = list(zip(*rows)) or [[] for _ in types]
    arrays = [pa.array(column, dtype) for column, dtype in zip(columns, types.values())]
    extra_columns = {
        name: pa.array(["x"] * len(rows), "string")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in types
    }
    return spark.createDataFrame(
        pa.table({**dict(zip(types, arrays)), **extra_columns})
    ).repartition(3)


def documents(spark, rows):
    return table(spark, rows, doc_id="int64", text="string")


def edge_case_rows():
    """Return rows covering nulls, empty and very long texts, unusual characters and duplicates."""
    duplicate_row = (7, random_text("repeated", 30))
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "One"),
        (5, "  two   Words \n\n <|endoftext|> it's  "),
        (6, "É ǅ İ ß 漢字 😀 a\u00a0b \u2003c \x00 e\u0301 \u0085 12,5%"),
        duplicate_row,
        duplicate_row,
        (None, random_text("nameless", 40)),
        (-9, random_text("long", 70_000)),
        (10, "x" * 20_000),
        (2**62, random_text("repeated", 30)),
    ]


def to_sorted_tuples(rows):
    """Convert a DataFrame or iterable of rows to deterministically sorted tuples for comparison."""
    return sorted(
        map(tuple, rows.collect() if hasattr(rows, "collect") else rows), key=repr
    )
