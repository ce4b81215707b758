"""Small test corpora and related helpers. All texts are synthetic."""

import random

from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "?!",
    "nul\x00inside",
    "Ünïcödé 漢字 🙂 é",
    "y" * 300_000,
    "so on " * 60_000,
]

# Column names that operators use for output or intermediate columns.
CONFLICTING_COLUMNS = """
    id result Result_ changed whole_row row more _salt content bucket count votes label component_id kept n_words
    n_hit contaminated quality toxicity score lang_pred pii_spans token_ids decoded perplexity a.b
""".split()


def make_documents(spark, texts):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_df(spark, list(enumerate(texts)), DOCUMENT_SCHEMA)


def make_edge_case_documents(spark):
    """Create a DataFrame of edge-case texts with a duplicate row, a null ID and all conflicting columns."""
    return with_conflicting_columns(
        make_df(
            spark,
            [*enumerate(EDGE_CASE_TEXTS), (3, "x"), (None, "no id")],
            DOCUMENT_SCHEMA,
        )
    )


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def assert_only_adds_columns(result_df, input_df, added_cols):
    """Assert that ``result_df`` contains ``added_cols`` and otherwise has the same rows and columns as ``input_df``."""
    assert sorted(result_df.columns) == sorted({*input_df.columns, *added_cols})
    unchanged_cols = [
        f"`{name}`" for name in input_df.columns if name not in added_cols
    ]
    assert sorted(result_df.select(unchanged_cols).collect(), key=repr) == sorted(
        input_df.select(unchanged_cols).collect(), key=repr
    )


def collect_by_id(df, *columns):
    """Collect ``columns`` into a dict keyed by the first column of ``df``. Multiple columns become tuples."""
    rows = df.select(df.columns[0], *columns).collect()
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def make_unique_words(prefix, count):
    """Return ``count`` distinct words that are unique to ``prefix``."""
    return [f"{prefix}w{i}" for i in range(count)]


def prose(seed, length=120, syllables="ba lo mi ter ne sha ru den pol wi"):
    """Generate sentences of synthetic words mixed with English stop words."""
    rng, words = random.Random(seed), []
    while len(words) < length:
        sentence = [
            (
                rng.choice(["the", "of", "and", "to", "in", "is", "that"])
                if rng.random() < 0.3
                else "".join(rng.choices(syllables.split(), k=rng.randint(2, 3)))
            )
            for _ in range(rng.randint(8, 14))
        ]
        words += f"{' '.join(sentence).capitalize()}.".split()
    return " ".join(words)


def naive_connected_components(ids, edges):
    """Map each ID to the smallest ID in its connected component, using naive relabelling."""
    labels = {node: node for node in ids}
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels
