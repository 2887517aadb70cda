"""Small test corpora. All texts are synthetic."""

import random
import string

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.compare import collect_records

# Texts that tend to break tokenizers and byte offset calculations.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "  Leading and trailing\r\n",
    "nul\x00byte no break sep\x1farator next\x85line",
    "ünïcödé 漢字 😀😀 é İstanbul",
    "x" * 700,
    "ha " * 300,
]


def generate_words(rng, n_words):
    """Generate random words varied enough that texts do not share phrases by chance."""
    lengths = rng.choices(range(1, 12), k=n_words)
    return [
        "".join(rng.choices(string.ascii_letters + "éß", k=length))
        for length in lengths
    ]


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(3)] = generate_words(rng, rng.randrange(1, 3))
    return words


def generate_overlapping_texts(seed, count=120):
    """Generate edge cases, originals, exact and near duplicates, excerpts and repetitive texts in random order."""
    rng = random.Random(seed)
    word_lists = [generate_words(rng, rng.randrange(3, 150)) for _ in range(count // 6)]
    while len(word_lists) < count:
        source = rng.choice(word_lists)
        start = rng.randrange(len(source))
        excerpt = source[start : start + rng.randrange(15, 50)]
        padding = [generate_words(rng, rng.randrange(12)) for _ in range(2)]
        edited = apply_random_edits(rng, source, rng.randrange(1, 5))
        repeated = excerpt[: rng.randrange(1, 9)] * rng.randrange(2, 30)
        word_lists.append(
            rng.choice(
                [source, edited, edited, padding[0] + excerpt + padding[1], repeated]
            )
        )
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(words).replace("a ", "a\n") for words in word_lists),
    ]
    rng.shuffle(texts)
    return {7 * i - 100: text for i, text in enumerate(texts)}


def make_documents_df(spark, rows, partitions=3):
    pairs = rows.items() if isinstance(rows, dict) else rows
    struct_array = pa.array(
        list(pairs), pa.struct({"doc_id": pa.int64(), "text": pa.string()})
    )
    return spark.createDataFrame(pa.Table.from_struct_array(struct_array)).repartition(
        partitions
    )


def collect_by_doc_id(df, *columns):
    return {
        row["doc_id"]: tuple(row[name] for name in columns)
        for row in collect_records(df)
    }


def read_sample_column(sample_dir, table_name, column):
    table = pq.read_table(f"{sample_dir}/{table_name}.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table[column].to_pylist()))


def query_documents(sample_dir, query):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'")
        return sorted(conn.sql(query).fetchall())
