"""Small synthetic corpora and brute-force reference implementations for testing the operators."""

import random
import re
import string

from tests.support import create_df

SYLLABLES = {
    "aa": "ka ki ku ra ri mo no shi ta to".split(),
    "bb": "sch ein ber ung lich ach keit ü en ge".split(),
    "cc": "ра ни ко ва ст ель про ый да же".split(),
}


def words(rng, n_words, language="aa"):
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def generate_text(seed, n_words, language="aa"):
    return " ".join(words(random.Random(seed), n_words, language))


def apply_word_edits(rng, text, n_edits):
    """Apply ``n_edits`` random word insertions, deletions or substitutions to the text."""
    edited = text.split(" ")
    for _ in range(n_edits):
        position = rng.randrange(len(edited))
        new_word = f"x{rng.randrange(10**6)}"
        edited[position : position + 1] = rng.choice(
            [[], [new_word], [new_word, edited[position]]]
        )
    return " ".join(edited)


def documents(spark, texts):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_df(spark, "doc_id bigint, text string", list(enumerate(texts)))


def tokenize_ascii(text):
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(r"[^ \t-\r]+", lowered)


def compute_edit_distances(pattern, text, anchored=True):
    """Return the last row of the Levenshtein matrix. Unless ``anchored``, a match may start anywhere in the text."""
    row = list(range(len(text) + 1)) if anchored else [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (pattern_token != text_token),
                )
            )
    return row


def find_connected_components(nodes, has_edge):
    """Map each node to the smallest node in its connected component by testing all pairs."""
    labels = {node: node for node in nodes}
    for a in nodes:
        for b in nodes:
            if a < b and labels[a] != labels[b] and has_edge(a, b):
                low, high = sorted((labels[a], labels[b]))
                labels = {
                    node: low if label == high else label
                    for node, label in labels.items()
                }
    return labels
