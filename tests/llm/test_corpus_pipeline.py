"""The whole pipeline over small made-up tables: what it drops, what it keeps and what it encodes."""

import os

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline


def test_the_pipeline_keeps_clean_texts_whole(spark, tmp_path):
    rng = np.random.default_rng(4)
    plain = [" ".join(f"w{k}" for k in rng.integers(0, 900, rng.integers(20, 200))) for _ in range(80)]
    # "badword" stands for a toxic word.
    toxic = [f"badword {' '.join(rng.permutation(text.split()))}" for text in plain[:40]]
    passage = " ".join(f"question{k}" for k in range(20))
    copies = [*plain[:10], *(f"{text} more" for text in plain[10:20])]
    texts = [*plain, *toxic, *copies, f"{plain[0][:40]} {passage} and so on", None, ""]
    rows = [(k, text, "en", f"s{k % 3}", len(text or "")) for k, text in enumerate(texts)]
    tables = {
        "documents": spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": spark.createDataFrame([(k, 1, int(80 <= k < 120)) for k in range(120)], "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([(1, passage)], "item_id long, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    length = [len(tokenizer.encode(text or "", add_special_tokens=False).ids) + 1 for text in texts]
    assert all(r.n_tokens == length[r.doc_id] for r in found)
    assert {r.doc_id for r in found} <= set(range(80))
    words = [0, 0, 0]
    for r in found:
        words[r.doc_id % 3] += len(texts[r.doc_id].split())
    total = sum(len(text.split()) for text in plain)
    assert sum(words) > 0.9 * total and words[0] > words[1] > words[2]
