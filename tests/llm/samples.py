"""Small test corpora covering edge cases. All texts and pages are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
EMBEDDING_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
)

# Names that collide with the operators' output or intermediate columns, plus some that need escaping.
CLASHING_NAMES = """id doc start end count length offset shard shelf digest content fingerprint group component_id
    KEPT n_words removed_spans kept_bytes ids decoded notices labels score rank vector piece sequence_id payload
    base words a.b `""".split()

_STOP_WORDS = "the of and to in".split()


def make_prose(seed: int, n_words: int) -> str:
    """Generate non-repetitive text that passes the quality rules."""
    rng = Random(seed)
    return " ".join(
        (
            rng.choice(_STOP_WORDS)
            if i % 4 == 0
            else "".join(rng.choices("abcdefghiklmnopéü", k=6))
        )
        for i in range(n_words)
    )


def make_overlapping_documents(
    seed: int, n_docs: int, alphabet: list[str], length_limit: int, separator: str
) -> list[tuple[int, str]]:
    """Generate documents with shuffled IDs from random text, repeating patterns and slices of earlier documents."""
    rng, texts = Random(seed), [alphabet]
    for _ in range(n_docs):
        tokens = []
        for _ in range(rng.randrange(6)):
            length = rng.randrange(1, length_limit)
            source = rng.choice(texts)
            start = rng.randrange(len(source) + 1)
            random_tokens = rng.choices(alphabet, k=length)
            tokens += rng.choice(
                [
                    random_tokens,
                    (random_tokens[:2] * length)[:length],
                    *[source[start : start + length]] * 3,
                ]
            )
        texts.append(tokens)
    return list(
        zip(rng.sample(range(-n_docs, n_docs), n_docs), map(separator.join, texts[1:]))
    )


def make_edge_case_documents() -> list[tuple[int, str | None]]:
    passage = make_prose(1, 60)
    base_text = make_prose(2, 900)
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c ",
        "one",
        "Two Words",
        "a\u00a0b\u2003c\x1cd\x85e",
        "İSTANBUL Ünïcode 😀 \u0378 ▁ J\u030c \x00 <|endoftext|> <s> <unk>",
        base_text,
        base_text,
        base_text.replace(" ", "\n", 30),
        base_text + " and one more",
        f"  {make_prose(3, 80)}\n{passage}\n{make_prose(4, 80)}  ",
        f"{passage}\t\t{make_prose(5, 200)} {passage}",
        "same line here\n \nsame line here\n \nsame line here\r\nother",
        "a" * 5000,
        "ab " * 3000,
        "é" * 99 + "x" + "é" * 150,
        make_prose(6, 30_000) + " " + passage + " Released under the MIT\nLicense.",
        "MIT license, mit-LICENSE; (GNU) General_Public license. Apache  License! submit licenses émit license",
        None,
    ]
    return [(-(2**62), passage), *enumerate(texts), (2**62, passage)]


def make_edge_case_pages() -> list[tuple[int, str | None, str | None]]:
    page = f"<nav><a href=/>Home</a></nav><article><p>{make_prose(1, 50)}</article><footer>Bye.</footer>"
    return [
        (5, "https://example.org/copy", page),
        (1, "https://example.org/ü\r\nWARC-Type: forged", page),
        (-2, None, None),
        (3, "", ""),
        (
            4,
            "https://example.org/long",
            f"<article>{f'<p>{make_prose(2, 500)}</p>' * 300}</article>",
        ),
        (
            6,
            "https://example.org/nested",
            "<article>WARC/1.1\r\nContent-Length: 3\r\n\r\n😀 &amp; more</article>",
        ),
        (7, "https://example.org/copy", page),
    ]


def make_edge_case_embeddings() -> list[tuple[int, list[float | None] | None]]:
    rng = Random(0)
    vectors = {
        vec_id: [rng.uniform(-1, 1) for _ in range(4)] for vec_id in range(-45, 60)
    }
    vectors |= dict.fromkeys(range(100, 150), [0.9, 0.9, -0.9, 0.5])
    vectors |= {
        20: None,
        40: [None, 1.0],
        60: [],
        80: [3.0],
        1: [float("nan")] * 4,
        2: [float("inf")] * 4,
        3: [0.0] * 4,
    }
    return list(vectors.items())


def make_arrow_table(schema: pa.Schema, rows: Iterable[tuple]) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: pa.Schema = DOCUMENT_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("mine").alias(name) for name in CLASHING_NAMES))


def write_corpus(
    output_dir: Path, documents: list, pages: list, embeddings: list
) -> str:
    """Write the three corpus tables, each with an extra null column for every name in ``CLASHING_NAMES``."""
    tables = {
        "documents": (DOCUMENT_SCHEMA, documents),
        "pages": (PAGE_SCHEMA, pages),
        "embeddings": (EMBEDDING_SCHEMA, embeddings),
    }
    for name, (schema, rows) in tables.items():
        extended_schema = pa.schema(
            [*schema, *(pa.field(column, pa.string()) for column in CLASHING_NAMES)]
        )
        pq.write_table(
            make_arrow_table(extended_schema, rows), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def read_rows(
    data_dir: str, name: str, schema: pa.Schema = DOCUMENT_SCHEMA
) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{name}.parquet", columns=schema.names)
            .to_pydict()
            .values()
        )
    )
