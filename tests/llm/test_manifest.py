"""The Merkle manifest against a plain recursion over small made-up rows."""

import hashlib
import zlib

import pytest

from ledgerspark.llm import queries

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, leaf int"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(doc_id, text, lang, source, n_chars):
    values = [doc_id, source, lang, n_chars, text]
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(digests):
    """(root, siblings of each leaf as (left, right) steps)."""
    proofs, groups = [[] for _ in digests], [[k] for k in range(len(digests))]
    while len(digests) > 1:
        nodes, merged = [], []
        for start in range(0, len(digests), 16):
            run = digests[start : start + 16]
            for k, members in enumerate(groups[start : start + 16]):
                for m in members:
                    proofs[m].append(("".join(run[:k]), "".join(run[k + 1 :])))
            nodes.append(sha("".join(run)))
            merged.append([m for members in groups[start : start + 16] for m in members])
        digests, groups = nodes, merged
    return digests[0], proofs


def expected(rows):
    by_source = {}
    for row in rows:
        by_source.setdefault(row[3], []).append((row[0], leaf(*row[:5]), row))
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    inner = {}
    for name in names:
        by_source[name].sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
        inner[name] = tree([r[1] for r in by_source[name]])
    root, outer = tree([inner[n][0] for n in names])
    for name, above in zip(names, outer):
        for (doc_id, own, row), below in zip(by_source[name], inner[name][1]):
            text, at = row[1], own
            if doc_id is not None and text is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0:
                at = leaf(doc_id, text.translate(LOWER), *row[2:5])
            for left, right in below + above:
                at = sha(left + at + right)
            proof = sha("".join(left + right for left, right in below + above))
            yield doc_id, own, inner[name][0], root, proof, at, at == root


def made_up(sizes):
    """Documents of sources with these many rows, with odd rows: nulls, repeats, empty and non-ASCII texts."""
    rows = []
    for s, size in enumerate(sizes):
        name = None if s == 1 else f"{'é' if s == 2 else 'S'}{s}"
        rows += [(len(rows) + k, f"Text {k} é", "en", name, k, 7) for k in range(size)]
    return rows


ODD = [(None, "A", None, None, None, 1), (None, "A", None, None, None, 1), (3, None, "en", "S0", 0, 1), (3, "", "en", "S0", 0, 1), (3, "", "en", "S0", 0, 1)]


@pytest.mark.parametrize("rows", [made_up([300, 17, 16, 1, *[2] * 20]) + ODD, made_up([40]), made_up([1]), made_up([3, 1]), []], ids=len)
def test_manifest_matches_a_recursion(spark, tmp_path, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    found = [tuple(r) for r in queries.dataset_manifest(spark, str(tmp_path)).collect()]
    order = lambda r: (r[0] is not None, r[0] or 0, r[1:])
    assert sorted(found, key=order) == sorted(expected(rows) if rows else [], key=order)
