"""Token counts that follow edits without encoding whole documents again."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from postpulse.llm.encoding import encoder

SEGMENT_CHARS = 512
TREE_SCHEMA = "doc_id long, text string, chars array<long>, tokens array<long>"
EDITED_SCHEMA = TREE_SCHEMA + ", tokens_before long, tokens_after long, encoded_chars long"


def next_break(text: str, at: int) -> int:
    """The first place from ``at`` on that no pre-token crosses, whatever is around it.

    That is before a single space or line feed between characters that aren't white space.
    """
    while True:
        space, line = text.find(" ", at), text.find("\n", at)
        at = max(space, line) if space < 0 or line < 0 else min(space, line)
        if at < 0 or at + 1 >= len(text):
            return len(text)
        if at and not text[at - 1].isspace() and not text[at + 1].isspace():
            return at
        at += 1


class TokenTree:
    """Characters and tokens of a text's segments, summed in binary trees.

    Node 1 is the root; nodes ``2 i`` and ``2 i + 1`` are below node ``i``; the last half are
    the segments in order.
    """

    def __init__(self, encode, text: str, chars: list[int] | None = None, tokens: list[int] | None = None):
        self.encode, self.text, self.encoded = encode, text, 0
        if chars is not None:
            self.chars, self.tokens = list(chars), list(tokens)
            return
        self._grow(self._segments(text))
        self.encoded = 0

    def _segments(self, text: str) -> list[tuple[int, int]]:
        """Characters and tokens of each segment that ``text`` divides into."""
        parts, at = [], 0
        while at < len(text):
            stop = next_break(text, at + SEGMENT_CHARS)
            parts.append((stop - at, len(self.encode(text[at:stop]))))
            at = stop
        self.encoded += len(text)
        return parts

    def _grow(self, parts: list[tuple[int, int]]) -> None:
        """Build the tree over known segments."""
        leaves = 1 << max(0, len(parts) - 1).bit_length()
        parts += [(0, 0)] * (leaves - len(parts))
        self.chars, self.tokens = ([0] * leaves + [p[k] for p in parts] for k in (0, 1))
        for node in range(leaves - 1, 0, -1):
            self._sum(node)

    def _sum(self, node: int) -> None:
        for values in (self.chars, self.tokens):
            values[node] = values[2 * node] + values[2 * node + 1]

    def _find(self, at: int) -> tuple[int, int]:
        """The segment that holds character ``at``, and where it starts."""
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if at >= start + self.chars[node] and self.chars[node + 1]:
                start += self.chars[node]
                node += 1
        return node, start

    def edit(self, start: int, length: int, replacement: str) -> None:
        """Replace characters; encode again only the segments touched, with two characters around."""
        start = min(max(start, 0), len(self.text))
        stop = min(start + max(length, 0), len(self.text))
        first, begin = self._find(max(start - 2, 0))
        last, last_begin = self._find(min(stop + 1, max(len(self.text) - 1, 0)))
        end = last_begin + self.chars[last]
        region = self.text[begin:start] + replacement + self.text[stop:end]
        self.text = self.text[:begin] + region + self.text[end:]
        parts = self._segments(region)
        if len(parts) > last + 1 - first:
            # More segments than there is room for: only counts move, no other text is encoded.
            leaves = list(zip(self.chars, self.tokens))
            self._grow([leaf for leaf in leaves[len(leaves) // 2:first] + parts + leaves[last + 1:] if leaf[0]])
            return
        for node, (chars, tokens) in zip(range(first, last + 1), parts + [(0, 0)] * (last + 1 - first)):
            self.chars[node], self.tokens[node] = chars, tokens
        low, high = first // 2, last // 2
        while low:
            for node in range(low, high + 1):
                self._sum(node)
            low, high = low // 2, high // 2


def _rows(schema: str, rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string(), "array<long>": pa.list_(pa.int64())}
    names, types = zip(*(part.split() for part in schema.split(", ")))
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(columns, types)], list(names))


def build_trees(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Token trees of whole texts, to be kept beside them.

    One row per input row with ``doc_id``, ``text`` (nulls as empty), and the ``chars`` and
    ``tokens`` of the tree's nodes. ``tokenizer`` is the folder of tokenizer files.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                trees = [TokenTree(encode, t or "") for t in part.column(1).to_pylist()]
                yield _rows(TREE_SCHEMA, [(i, t.text, t.chars, t.tokens)
                                          for i, t in zip(part.column(0).to_pylist(), trees)])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(build, TREE_SCHEMA)


def apply_edits(trees: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Apply each row's ``edits`` in turn and bring its token tree up to date.

    ``trees`` is the result of ``build_trees`` with a column ``edits``, an array of structs
    (``start``, ``length``, ``replacement``) in characters of the text as the edits before left
    it. Places beyond the text's end mean its end; a null array is no edit, a null part nothing.
    Returns the edited text and tree with ``tokens_before``, ``tokens_after`` and
    ``encoded_chars``, the number of characters that had to be encoded.
    """
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = []
                for doc_id, text, chars, tokens, edits in zip(
                        *(column.to_pylist() for column in batch.slice(at, 256).columns)):
                    tree = TokenTree(encode, text, chars, tokens)
                    for edit in edits or []:
                        if edit:
                            tree.edit(edit["start"] or 0, edit["length"] or 0, edit["replacement"] or "")
                    rows.append((doc_id, tree.text, tree.chars, tree.tokens, tokens[1] if len(tokens) > 1 else 0,
                                 tree.tokens[1], tree.encoded))
                yield _rows(EDITED_SCHEMA, rows)

    return trees.select("doc_id", "text", "chars", "tokens", "edits").mapInArrow(apply, EDITED_SCHEMA)
