"""Helpers for small test corpora. All words, insults and addresses in these tests are synthetic."""

import random
import string

import pyarrow as pa

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "version",
    "node",
    "gone",
    "bucket",
    "digest",
    "findings",
    "n_rows",
    "word",
    "_slice",
    "a.`b`",
)


class TextGenerator:
    """Seeded generator of reproducible random text."""

    def __init__(self, seed=0, alphabet=string.ascii_lowercase, n_words=3000):
        self.random = random.Random(seed)
        self.vocabulary = [
            "".join(self.random.choices(alphabet, k=self.random.randint(2, 9)))
            for _ in range(n_words)
        ]

    def words(self, n_words):
        return " ".join(self.random.choices(self.vocabulary, k=n_words))

    def sentences(self, n_sentences):
        return " ".join(
            self.words(self.random.randint(1, 14)).capitalize() + "."
            for _ in range(n_sentences)
        )

    def edited(self, text, n_edits):
        """Return the text with up to `n_edits` random word substitutions, insertions or deletions."""
        words = text.split(" ")
        for _ in range(n_edits):
            position = self.random.randrange(len(words) + 1)
            words[position : position + self.random.randint(0, 1)] = self.words(
                self.random.randint(0, 1)
            ).split()
        return " ".join(words)


def create_corpus_df(spark, texts, ids=None, n_partitions=3):
    """Create a corpus DataFrame with an extra string column per conflicting name. Ids default to 0, 1, 2, ..."""
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    extra_columns = {
        name: pa.array([name] * len(texts), pa.string())
        for name in CONFLICTING_COLUMN_NAMES
    }
    table = pa.table(
        {"doc_id": ids, "text": pa.array(texts, pa.string()), **extra_columns}
    )
    return spark.createDataFrame(table).repartition(n_partitions)


def collect_sorted_by_id(df):
    """Collect rows sorted by `doc_id`, nulls first, breaking ties on the remaining values."""
    return sorted(
        df.collect(), key=lambda row: (row.doc_id is not None, row.doc_id, repr(row))
    )


def assert_extra_columns_preserved(rows):
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES
    )


def reference_connected_components(n_nodes, edges):
    """Return the smallest node id in each node's connected component. Nodes are numbered from 0."""
    roots = list(range(n_nodes))
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        roots = (
            [low if root == high else root for root in roots] if low != high else roots
        )
    return roots
