"""Small test corpora. All texts are synthetic."""

import hashlib
import random

DOCUMENT_SCHEMA = "doc_id long, text string"

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = [
    "score",
    "predicted",
    "clauses",
    "lang_pred",
    "doc",
    "row",
    "text_hash",
    "words",
    "lines",
    "start",
    "spans",
    "removed",
    "removed_lines",
    "kept_bytes",
    "fingerprint",
    "item_id",
    "toxic",
    "target",
    "n_tokens",
]


def generate_text(seed, num_words):
    """Generate random text from a vocabulary large enough that different seeds share no passage."""
    rng = random.Random(seed)
    syllables = [
        "ba",
        "ko",
        "mi",
        "ren",
        "sul",
        "té",
        "ung",
        "vor",
        "zi",
        "ña",
        "pel",
        "gri",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r "),
    (4, "12 + 34"),
    (5, generate_text(5, 120)),
    (5, generate_text(5, 120)),
    (6, generate_text(6, 90)),
    (6, generate_text(66, 70)),
    (None, generate_text(7, 80)),
    (None, None),
    (-8, "Ünï ÜNÏ 😀 𝔘 x y\x00z <|endoftext|> it's\r\n\n"),
    (9, "\n".join(generate_text(line, 60) for line in range(100, 1100))),
]


def make_edge_case_documents(spark):
    """Create documents with nulls, empty and very long texts, duplicate IDs and rows, and conflicting column names."""
    schema = ", ".join(
        [DOCUMENT_SCHEMA, *(f"{name} string" for name in CONFLICTING_COLUMNS)]
    )
    return spark.createDataFrame(
        [(*row, *["extra"] * len(CONFLICTING_COLUMNS)) for row in EDGE_CASE_ROWS],
        schema,
    )


def make_documents(spark, texts):
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), DOCUMENT_SCHEMA)


def sorted_rows(rows):
    return sorted(map(tuple, rows), key=repr)


def reference_trie(conversations):
    """Compute the expected prefix trie rows in memory from a mapping of conversation ID to (role, text) turns."""
    children = {(): {}}
    members = {(): []}
    terminal_ids = {(): []}
    parents = {(): None}
    word_counts = {(): 0}
    for conv_id, turns in sorted(conversations.items()):
        node = ()
        members[node].append(conv_id)
        for depth, turn in enumerate(turns, start=1):
            parent = node
            node = children[node].setdefault(turn, (conv_id, depth))
            if node not in members:
                children[node], members[node], terminal_ids[node] = {}, [], []
                parents[node], word_counts[node] = parent, len(turn[1].encode().split())
            members[node].append(conv_id)
        terminal_ids[node].append(conv_id)
    leaf_counts, words_saved, rows = {}, {}, []
    for node in reversed(members) if conversations else []:
        child_nodes = children[node].values()
        leaf_counts[node] = sum(leaf_counts[child] for child in child_nodes) or 1
        words_saved[node] = (
            sum(words_saved[child] for child in child_nodes)
            + (len(members[node]) - 1) * word_counts[node]
        )
        digest = hashlib.sha256(
            ",".join(map(str, terminal_ids[node])).encode()
        ).hexdigest()
        position = (
            (members[node][0], node[1], members[parents[node]][0])
            if node
            else (members[node][0], 0, None)
        )
        rows.append(
            (
                *position,
                len(members[node]),
                len(child_nodes),
                leaf_counts[node],
                words_saved[node],
                digest,
            )
        )
    return sorted_rows(rows)
