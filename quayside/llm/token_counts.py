"""Token counts that follow edits without encoding whole documents again.

A document is kept as leaves, pieces of text between which no token can cross,
under a binary tree with the characters and tokens below each node. An edit
finds its leaves by the character sums, encodes only them again, with the leaf
before where the edit touches a leaf's start, and updates the sums above.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.subwords import Subwords, subwords

#: Characters in a leaf, at least.
LEAF = 256


class Tree:
    """The leaves of one text and, from node 1 at the top, sums of characters and tokens."""

    def __init__(self, text: str, encoder: Subwords):
        self.encoder, self.encoded = encoder, 0
        self.leaves: list[str] = []
        held: list[str] = []
        size = 0
        for piece in encoder.pieces(text):
            held.append(piece)
            size += len(piece)
            if size >= LEAF:
                self.leaves.append("".join(held))
                held, size = [], 0
        self.leaves.append("".join(held))
        self.width = 1 << (len(self.leaves) - 1).bit_length()
        self.leaves += [""] * (self.width - len(self.leaves))
        self.characters, self.tokens = [0] * 2 * self.width, [0] * 2 * self.width
        for i, leaf in enumerate(self.leaves):
            self._count(i, leaf)
        for node in range(self.width - 1, 0, -1):
            self._sum(node)
        self.encoded = 0

    def _count(self, i: int, leaf: str) -> None:
        self.leaves[i] = leaf
        self.characters[self.width + i] = len(leaf)
        self.tokens[self.width + i] = len(self.encoder.encode(leaf))
        self.encoded += len(leaf)

    def _sum(self, node: int) -> None:
        for sums in (self.characters, self.tokens):
            sums[node] = sums[2 * node] + sums[2 * node + 1]

    def _find(self, at: int) -> tuple[int, int]:
        """The leaf that holds a character, and its place there; the end belongs to the last leaf with text."""
        node = 1
        while node < self.width:
            node *= 2
            if at >= self.characters[node] and (at > self.characters[node] or self.characters[node + 1]):
                at -= self.characters[node]
                node += 1
        return node - self.width, at

    def edit(self, start: int, removed: int, added: str) -> None:
        """Replace ``removed`` characters from ``start`` on; places beyond the text's end mean its end."""
        total = self.characters[1]
        start = min(max(start, 0), total)
        removed = min(max(removed, 0), total - start)
        first, at = self._find(start)
        last, to = self._find(start + removed)
        changed = [*range(first, last + 1)]
        text = self.leaves[first][:at]
        text += added + self.leaves[last][to:]
        # A leaf starts safely as long as its space and the character after it stay.
        while at < 2 and first:
            first -= 1
            at += len(self.leaves[first])
            text = self.leaves[first] + text
            changed.append(first)
        for i in changed:
            self._count(i, text if i == first else "")
        above = {(self.width + i) // 2 for i in changed} - {0}
        while above:
            for node in above:
                self._sum(node)
            above = {node // 2 for node in above} - {0}


def recount(docs: DataFrame, edits: DataFrame, tokenizer: str) -> DataFrame:
    """Tokens of each document (doc_id, text) before and after its edits.

    ``edits`` has doc_id, number, start, removed and added; a document's edits
    apply in order of number, each to the text that the one before left. Null
    numbers come first, and other nulls count as 0 or as no text. Returns
    doc_id, n_tokens_before, n_tokens, n_chars and n_chars_encoded, which is
    what the edits made to be encoded again. A null text counts as empty;
    repeated documents get the same edits each; edits without a document go.
    """
    def run(batches):
        encoder = subwords(tokenizer)
        for batch in batches:
            rows = []
            for text, own in zip(batch["text"], batch["edits"].to_pylist(), strict=True):
                tree = Tree(text.as_py() or "", encoder)
                before = tree.tokens[1]
                for e in own or []:
                    tree.edit(e["start"] or 0, e["removed"] or 0, e["added"] or "")
                rows.append((before, tree.tokens[1], tree.characters[1], tree.encoded))
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(c, pa.int64()) for c in columns)],
                ["doc_id", "n_tokens_before", "n_tokens", "n_chars", "n_chars_encoded"])

    own = (edits.where("doc_id is not null").groupBy("doc_id")
           .agg(F.array_sort(F.collect_list(F.struct("number", "start", "removed", "added"))).alias("edits")))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", "text").join(own, "doc_id", "left")
            .mapInArrow(run, f"doc_id {kind}, n_tokens_before long, n_tokens long, n_chars long, n_chars_encoded long"))
