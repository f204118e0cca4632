"""Small synthetic test corpora and reference implementations of shared logic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from tokenizers import Tokenizer

from fraudlens.llm.tokenization import resolve_tokenizer_path

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for their own intermediate and result columns.
CONFLICTING_COLUMNS = (
    "a b bare block bucket cell chars checksum component_id copies count digest draw dropped_id fingerprint found "
    "group group_size held_out id ids keep_id kept lang_pred length n_tokens node norm offset paths place "
    "probability rank rate row rows score sequence_id shard size spans start tokens topic vector"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12 34",
    "Two words",
    "two\twords\n",
    "naïve café, ΟΔΟΣ 漢字 😀 é.",
    "no break and\u0085more \x00 \x1c",
    "<|endoftext|> it's   done .\n\n",
    generate_text(1, 30_000),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = {name: lit("unrelated") for name in CONFLICTING_COLUMNS}
    return df.withColumns({**extra_columns, "odd.name": create_map(lit("key"), lit(1))})


def documents(spark: SparkSession, texts, num_partitions: int = 3) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` pairs or plain texts, whose ID is their index."""
    pairs = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    rows = [(doc_id, text, None, None, None) for doc_id, text in pairs]
    return with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(num_partitions)
    )


def make_edge_case_documents(
    spark: SparkSession, extra_texts=()
) -> tuple[DataFrame, dict[int, str | None]]:
    """Return a DataFrame of edge-case texts and IDs, and the texts expected after deduplicating by ID."""
    texts = dict(enumerate([*EDGE_CASE_TEXTS, *extra_texts]))
    texts |= {
        -(2**63): "least id",
        2**63 - 1: "greatest id",
        -7: "same row twice",
        -8: "the greater text",
    }
    rows_to_drop = [
        (None, "no id"),
        (None, None),
        (-7, "same row twice"),
        (-8, "a lesser text"),
        (-8, None),
    ]
    return documents(spark, [*rows_to_drop, *texts.items()]), texts


def collect_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict mapping the first column, which must be unique, to the remaining values."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: tuple(row[1:]) for row in rows}


def load_reference_tokenizer(tokenizer_name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_ids(
    tokenizer_name: str, texts: dict, eos_id: int
) -> dict[int, list[int]]:
    tokenizer = load_reference_tokenizer(tokenizer_name)
    return {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        for doc_id, text in texts.items()
    }


def least_reachable(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using depth-first search."""
    neighbors = {node: [] for node in nodes}
    component_ids = {}
    for a, b in edges:
        neighbors[a].append(b)
        neighbors[b].append(a)
    for root in sorted(neighbors):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbors[node]
    return component_ids
