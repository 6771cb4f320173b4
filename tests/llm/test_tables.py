"""Operators over whole tables against plain versions of their results."""

import os

import numpy as np
from tokenizers import Tokenizer

from dutyrisk.llm import queries
from tests.llm import brute


def rows(df):
    return [tuple(r) for r in df.collect()]


def documents(spark, folder):
    return rows(queries.table(spark, folder, "documents").select("doc_id", "text"))


def test_near_duplicates(spark, folder):
    found = rows(queries.near_duplicates(spark, folder))
    docs = documents(spark, folder)
    assert len(found) == len(docs) and set(found) == brute.simhash(docs)


def test_shared_lines(spark, folder):
    found = rows(queries.shared_lines(spark, folder))
    docs = documents(spark, folder)
    assert len(found) == len(docs) and set(found) == brute.shared_lines(docs)


def test_packed_sequences(spark, folder):
    found = rows(queries.packed_sequences(spark, folder))
    tokenizer = Tokenizer.from_file(queries.tokenizer_file())
    assert {r[:5] for r in found} == brute.piece_checksums(tokenizer, documents(spark, folder))
    sequences = {}
    for *_, length, _, sequence, offset in found:
        sequences.setdefault(sequence, []).append((offset, length))
    for pieces in sequences.values():
        ends = np.cumsum([0, *(length for _, length in sorted(pieces))])
        assert [offset for offset, _ in sorted(pieces)] == ends[:-1].tolist() and ends[-1] <= 1024
    assert len(sequences) <= 1.05 * sum(r[3] for r in found) / 1024 + 1


def test_near_duplicate_vectors(spark, folder):
    vectors = rows(queries.table(spark, folder, "embeddings").select("vec_id", "embedding", "label"))
    found = rows(queries.near_duplicate_vectors(spark, folder))
    assert len(found) == len(vectors) and set(found) == brute.vector_links(vectors)


def test_nearest_vectors(spark, folder):
    vectors = rows(queries.table(spark, folder, "embeddings").select("vec_id", "embedding"))
    found = rows(queries.nearest_vectors(spark, folder))
    assert len(found) == len(set(found)) and set(found) == brute.best_products(vectors)


def test_secrets(spark, folder):
    import hashlib
    found = {r.doc_id: r for r in queries.secrets(spark, folder).collect()}
    for doc_id, text in documents(spark, folder):
        known = brute.known_secrets(text)
        joined = ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in known)
        row, kinds = found[doc_id], [k for *_, k in known]
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(map(kinds.count, ("assign", "access", "hex")))
        assert row.base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        assert set(joined.split(",")) <= set(row.spans.split(",")) | {""}


def held_out_scores(spark, query, label):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = query(spark, folder).where("held_out")
    known = queries.table(spark, folder, "labels").select("doc_id", label)
    pairs = np.array(rows(scored.join(known, "doc_id").select("score", "predicted", label)), float)
    score, predicted, truth = pairs.T
    order = np.argsort(np.argsort(score)) + 1
    ones = truth.sum()
    area = (order[truth == 1].sum() - ones * (ones + 1) / 2) / (ones * (len(truth) - ones))
    return area, (predicted == truth).mean(), predicted[truth == 0].mean()


def test_quality_on_documents_it_has_not_seen(spark):
    area, accuracy, _ = held_out_scores(spark, queries.quality, "quality")
    assert area > 0.95 and accuracy > 0.95


def test_toxicity_on_documents_it_has_not_seen(spark):
    area, accuracy, false_alarms = held_out_scores(spark, queries.toxicity, "toxic")
    assert area > 0.9 and accuracy > 0.95 and false_alarms < 0.02


def test_languages_on_documents_it_has_not_seen(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    truth = queries.table(spark, folder, "documents").select("doc_id", "lang")
    found = queries.languages(spark, folder).where("held_out").join(truth, "doc_id")
    right = found.where("lang_pred = lang").count()
    assert right > 0.98 * found.count()
