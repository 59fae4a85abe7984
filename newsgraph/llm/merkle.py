"""Merkle tree fingerprints for documents: equal roots mean equal texts, and differing subtrees locate the edits.

The levels below the root are sections, paragraphs (lines) and sentences, so an edit can be located even in a
single-paragraph text. A section ends at a blank line or after a paragraph with a small hash. Boundaries are
content-defined, so an insertion changes only the subtrees around it.
"""

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsgraph.llm.batches import list_array, iter_slices
from newsgraph.llm.corpus import sanitize_text

# Each level below the root is stored as two lists: 64-bit digests, and the end offset of each node's children in the
# next level. The children of a sentence are its code points.
_LEVELS = ("section", "paragraph", "sentence")
_LIST_FIELDS = [
    f"{level}_{suffix}" for level in _LEVELS for suffix in ("digests", "ends")
]
_TREE_SCHEMA = "root string, " + ", ".join(
    f"{level}_digests array<bigint>, {level}_ends array<int>" for level in _LEVELS
)
_SPANS_SCHEMA = "array<struct<start int, end int>>"

_SENTENCE = re.compile(r"[^.!?。\n]*[.!?。\n][.!?。\s]*|.+")
_MEAN_SECTION_PARAGRAPHS = 8
_DIGEST_BYTES = 16


def _digest(node_type: bytes, content: bytes) -> bytes:
    return blake2b(node_type + content).digest()[:_DIGEST_BYTES]


def _build_parent_level(
    node_type: bytes, children: list[bytes], is_last: list[bool]
) -> tuple[list[bytes], list[int]]:
    """Group children into parents at the ``is_last`` boundaries, and return the parents' digests and end offsets."""
    ends = [end for end, last in enumerate(is_last, 1) if last or end == len(children)]
    return [
        _digest(node_type, b"".join(children[start:end]))
        for start, end in pairwise([0, *ends])
    ], ends


def _build_tree(text: str) -> tuple[str, list[tuple[list[bytes], list[int]]]]:
    """Return the root digest and levels of a text's Merkle tree."""
    sentences = _SENTENCE.findall(text)
    sentence_digests = [_digest(b"t", sentence.encode()) for sentence in sentences]
    paragraph_digests, paragraph_ends = _build_parent_level(
        b"p", sentence_digests, ["\n" in sentence for sentence in sentences]
    )
    is_section_end = [
        digest[-1] < 256 // _MEAN_SECTION_PARAGRAPHS
        or sentences[end - 1].count("\n") > 1
        for digest, end in zip(paragraph_digests, paragraph_ends, strict=True)
    ]
    section_digests, section_ends = _build_parent_level(
        b"s", paragraph_digests, is_section_end
    )
    levels = [
        (section_digests, section_ends),
        (paragraph_digests, paragraph_ends),
        (sentence_digests, list(accumulate(map(len, sentences)))),
    ]
    return _digest(b"r", b"".join(section_digests)).hex(), levels


def _build_trees(texts: pa.Array) -> pa.StructArray:
    roots, levels = zip(*map(_build_tree, texts.to_pylist()), strict=True)
    fields = [pa.array(roots)]
    for level in zip(*levels, strict=True):
        digests, ends = zip(*level, strict=True)
        counts = [len(node_ends) for node_ends in ends]
        truncated_digests = np.frombuffer(
            b"".join(chain.from_iterable(digests)), np.int64
        )[:: _DIGEST_BYTES // 8]
        fields += [
            list_array(counts, truncated_digests),
            list_array(counts, np.fromiter(chain.from_iterable(ends), np.int32)),
        ]
    return pa.StructArray.from_arrays(fields, ["root", *_LIST_FIELDS])


def _iter_tree_levels(
    trees: pa.StructArray,
) -> Iterator[list[tuple[list[int], list[int]]]]:
    """Yield each tree as a list of (digests, child offsets) pairs, one per level."""
    fields = [
        (trees.field(name).values.to_numpy(), trees.field(name).offsets.to_numpy())
        for name in _LIST_FIELDS
    ]
    for row in range(len(trees)):
        row_fields = [
            values[offsets[row] : offsets[row + 1]].tolist()
            for values, offsets in fields
        ]
        yield [
            (digests, [0, *ends])
            for digests, ends in zip(row_fields[::2], row_fields[1::2], strict=True)
        ]


def _find_unmatched_nodes(
    nodes: list[int], digests: list[int], other_digests: list[int]
) -> Iterator[int]:
    remaining_counts = Counter(other_digests)
    for node in nodes:
        if remaining_counts.get(digests[node]):
            remaining_counts[digests[node]] -= 1
        else:
            yield node


def _diff_trees(old: list, new: list) -> list[list[list[int]]]:
    """Return the spans unique to each text, descending only into unmatched subtrees."""
    spans = [[[0, len(tree[0][0])]] for tree in (old, new)]
    for level in zip(old, new, strict=True):
        nodes = [[node for span in side for node in range(*span)] for side in spans]
        node_digests = [
            [digests[node] for node in side]
            for side, (digests, _) in zip(nodes, level, strict=True)
        ]
        spans = [[], []]
        for diff_spans, side, (digests, offsets), other_digests in zip(
            spans, nodes, level, reversed(node_digests), strict=True
        ):
            for node in _find_unmatched_nodes(side, digests, other_digests):
                if diff_spans and diff_spans[-1][1] == offsets[node]:
                    diff_spans[-1][1] = offsets[node + 1]
                else:
                    diff_spans.append([offsets[node], offsets[node + 1]])
    return spans


def _to_span_array(span_lists: list[list[list[int]]]) -> pa.ListArray:
    spans = np.array(list(chain.from_iterable(span_lists)), np.int32).reshape(-1, 2)
    return list_array(
        [len(spans) for spans in span_lists],
        pa.StructArray.from_arrays(spans.T, ["start", "end"]),
    )


def merkle_tree(text: Column | str) -> Column:
    """Build a text's Merkle tree, treating null as empty. The ``root`` field is the fingerprint, as 32 hex digits."""

    @F.arrow_udf(_TREE_SCHEMA)
    def build_trees(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_build_trees(texts[rows]) for rows in iter_slices(texts)]
        )

    return build_trees(sanitize_text(text))


def compare_trees(old: Column | str, new: Column | str) -> Column:
    """Diff two non-null :func:`merkle_tree` values without needing the original texts.

    ``removed`` and ``added`` are the code-point spans, end exclusive, of the sentences found only in the old or only in
    the new text. ``likeness`` is the fraction of both texts outside those spans, or 1 if both are empty. Reordering
    sentences changes the root but not ``likeness``.
    """

    @F.arrow_udf(f"likeness double, removed {_SPANS_SCHEMA}, added {_SPANS_SCHEMA}")
    def compare(old_trees: pa.Array, new_trees: pa.Array) -> pa.Array:
        similarities, removed, added = [], [], []
        for trees in zip(
            _iter_tree_levels(old_trees), _iter_tree_levels(new_trees), strict=True
        ):
            only_old, only_new = _diff_trees(*trees)
            total_chars = sum(tree[-1][1][-1] for tree in trees)
            similarities.append(
                1
                - sum(end - start for start, end in only_old + only_new)
                / max(total_chars, 1)
            )
            removed.append(only_old)
            added.append(only_new)
        fields = [
            pa.array(similarities, pa.float64()),
            _to_span_array(removed),
            _to_span_array(added),
        ]
        return pa.StructArray.from_arrays(fields, ["likeness", "removed", "added"])

    return compare(old, new)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``tree`` for every row, including duplicates and rows with a null id.

    Null text is treated as empty and texts are never truncated. Other columns are ignored, and empty input gives
    empty output.
    """
    trees = docs.select("doc_id", merkle_tree("text").alias("tree"))
    return trees.select("doc_id", F.col("tree.root").alias("fingerprint"), "tree")


def compare_versions(pairs: DataFrame, old_col: str, new_col: str) -> DataFrame:
    """Add ``old_fingerprint``, ``new_fingerprint`` and the :func:`compare_trees` fields for two text columns.

    Null text is treated as empty. Existing columns with the output names are overwritten.
    """
    old_tree = merkle_tree(old_col)
    new_tree = merkle_tree(new_col)
    diff = compare_trees(old_tree, new_tree)
    roots = {"old_fingerprint": old_tree["root"], "new_fingerprint": new_tree["root"]}
    return pairs.withColumns(
        roots | {name: diff[name] for name in ("likeness", "removed", "added")}
    )
