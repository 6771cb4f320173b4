"""Web archives, hash-tree manifests and linked tokens against plain versions, also on odd rows."""

import base64
import hashlib
import itertools
import sys
from bisect import bisect_left
from collections import Counter

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from dutyrisk.llm import queries
from dutyrisk.llm.merkle import fold_proof, merkle_manifest, proof_digests, record_digest
from dutyrisk.llm.token_alignment import align_tokens, weigh_links
from dutyrisk.llm.web_archive import capture_history, merge_runs, read_archives, write_archives
from dutyrisk.sources.sinks import Staging, checkpoint_root


def rows(df):
    return [tuple(r) for r in df.collect()]


# ---------------------------------------------------------------- archives


def archived(pages):
    """Size, digest, kind and referred page of every page, given as id and payload."""
    first, out = {}, []
    for page, payload in pages:
        first[payload or ""] = min(first.get(payload or "", page), page)
    for page, payload in pages:
        whole, body = first[payload or ""] == page, (payload or "").encode()
        digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
        out.append((page, len(body), digest, "response" if whole else "revisit", None if whole else first[payload or ""]))
    return Counter(out)


def test_archived_pages(spark, folder):
    found = queries.archived_pages(spark, folder).orderBy("place").collect()
    pages = rows(queries.table(spark, folder, "pages").select("page_id", "html"))
    assert Counter(tuple(r)[:5] for r in found) == archived(pages)
    order = [(r.url_key, r.captured_at, str(r.page_id)) for r in found]
    assert order == sorted(order)


def test_records_keep_line_ends(spark):
    """Payloads that hold, begin or end like the blank line between two records."""
    payloads = ["a\r\n\r\n", "\r\n", "\r\n\r", "\r\r\n\r\n\r\n", "\r\n\r\n" * 40_000 + "\r\n", "", None, "\r\n", "z" * 3_000_000 + "\r",
                "é\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\nx", "\n\r\n\r\n\r"]
    urls = ["http://a.b/x\ny", None, "no url", "", *["https://me@A.b:80/?q"] * 7]
    given = [(n, url, payload, "x") for n, (url, payload) in enumerate(zip(urls, payloads))]
    pages = spark.createDataFrame(given, "page_id long, url string, html string, digest string").coalesce(2)
    path = f"{Staging(spark, checkpoint_root(spark)).root}/archives"
    write_archives(pages, path, captured_at=F.lit("2024-01-01").cast("timestamp"))
    found = capture_history(read_archives(spark, path)).orderBy("place").collect()
    told = Counter(
        (int(r.record_id), r.payload_bytes, r.payload_digest, r.record_type, r.refers_to and int(r.refers_to)) for r in found)
    assert told == archived([(n, payload) for n, _, payload, _ in given])
    assert [r.url_key for r in found] == ["", "", *["b,a)/?q"] * 7, "b,a)/x%0Ay", "no%20url"]


def test_pages_without_id_and_small_ones_are_written_whole(spark):
    pages = spark.createDataFrame([(None, "u", "same"), (1, "u", "same"), (2, "u", "same"), (3, "u", "it"), (4, "u", "it")],
                                  "page_id long, url string, html string")
    path = f"{Staging(spark, checkpoint_root(spark)).root}/archives"
    write_archives(pages, path, captured_at=F.lit("2024-01-01").cast("timestamp"), revisit_bytes=3)
    found = {(r.record_id, r.record_type, r.refers_to) for r in read_archives(spark, path).collect()}
    assert found == {(None, "response", None), ("1", "response", None), ("2", "revisit", "1"), ("3", "response", None), ("4", "response", None)}
    write_archives(pages.limit(0), f"{path}-none", captured_at=F.current_timestamp())
    assert capture_history(read_archives(spark, f"{path}-none")).count() == 0


def test_runs_merge_in_order():
    for count in range(7):
        runs = [[(n * k % 11, k) for n in range(k)] for k in range(count)]
        merged = list(merge_runs([iter(sorted(r)) for r in runs]))
        assert merged == sorted(itertools.chain(*runs))


# ---------------------------------------------------------------- manifests


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes, fanout):
    """The root and every node's proof, each step as the digests before and behind."""
    under, proofs = [[n] for n in range(len(nodes))], [[] for _ in nodes]
    while len(nodes) > 1:
        runs = [range(at, min(at + fanout, len(nodes))) for at in range(0, len(nodes), fanout)]
        for run in runs:
            for own in run:
                step = "".join(nodes[n] for n in run if n < own), "".join(nodes[n] for n in run if n > own)
                for leaf in under[own]:
                    proofs[leaf].append(step)
        under = [[leaf for n in run for leaf in under[n]] for run in runs]
        nodes = [sha("".join(nodes[n] for n in run)) for run in runs]
    return nodes[0], proofs


def manifest(docs, fanout):
    """``docs``: group, id and leaf. Gives group, id, leaf, subroot, root and all digests of the proof."""
    groups = {}
    for group, *leaf in docs:
        groups.setdefault(group, []).append(leaf)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    leaves = [sorted(groups[g], key=lambda x: (x[0] is not None, *x)) for g in names]
    trees = [tree([leaf for _, leaf in own], fanout) for own in leaves]
    root, tops = tree([subroot for subroot, _ in trees], fanout)
    return Counter(
        (name, doc, leaf, subroot, root, "".join(a + b for a, b in proof + top))
        for name, own, (subroot, proofs), top in zip(names, leaves, trees, tops) for (doc, leaf), proof in zip(own, proofs))


@pytest.mark.parametrize("fanout, block_levels", [(2, 5), (3, 12)])
def test_manifest(spark, folder, fanout, block_levels):
    docs = queries.table(spark, folder, "documents").select("doc_id", "lang", "text").where("doc_id % 3 = 0 or lang = 'de'")
    found = merkle_manifest(
        docs, record_digest("doc_id", "text"), group_col="lang", order_col="doc_id", fanout=fanout, block_levels=block_levels)
    found = found.withColumn("folded", fold_proof("leaf", "proof")).withColumn("proof", proof_digests("proof")).collect()
    leaves = [(lang, n, sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (n, text))))
              for n, lang, text in rows(docs)]
    assert Counter((r.lang, r.doc_id, r.leaf, r.subroot, r.root, r.proof) for r in found) == manifest(leaves, fanout)
    assert all(r.folded == r.root for r in found)


def test_manifest_of_odd_rows(spark):
    given = [(1, None, None), (2, "", ""), (2, "", ""), (None, "b", "x" * 500_000), (7, "b", "é")]
    docs = spark.createDataFrame([(*r, "clash") for r in given], "id long, tree string, text string, place string")
    leaf = record_digest("id", "text")
    found = merkle_manifest(docs, leaf, group_col="tree", order_col="id", keep=["place"])
    assert found.columns == ["tree", "id", "place", "leaf", "subroot", "root", "proof"]
    assert found.where(fold_proof("leaf", "proof") == F.col("root")).count() == len(given)
    changed = fold_proof(F.sha2(F.lit("changed").cast("binary"), 256), "proof")
    assert found.where(changed == F.col("root")).count() == 0
    alone = merkle_manifest(docs.where("id = 7"), leaf, group_col="tree", order_col="id").first()
    assert alone.leaf == alone.subroot == alone.root and alone.proof == []
    assert merkle_manifest(docs.limit(0), leaf, group_col="tree", order_col="id").count() == 0


# ---------------------------------------------------------------- tokens


class PlainAlignment:
    def __init__(self):
        self.a = Tokenizer.from_file(queries.tokenizer_file())
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=queries.tokenizer_file("piece_bpe_32k.model"))

    def groups(self, text):
        """Groups of ids; ends are found by decoding the byte-level tokens one after the other."""
        whole = " " + (text or "")
        if not text:
            return []
        a, b = self.a.encode(whole, add_special_tokens=False), self.b.encode(text)
        pieces = [self.b.id_to_piece(n) for n in b]
        raw = [bytes([int(p[3:5], 16)]) if self.b.is_byte(n) else p.replace("▁", " ").encode() for n, p in zip(b, pieces)]
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [n for n in range(256) if n not in visible]
        size = {chr(n): 1 for n in visible} | {chr(256 + n): 1 for n in range(len(hidden))}
        if b"".join(raw) != whole.encode():
            return []
        ends_a = list(itertools.accumulate(sum(size[c] for c in t) for t in a.tokens))
        ends_b = list(itertools.accumulate(map(len, raw)))
        cuts = sorted(set(ends_a) & set(ends_b))
        own_a, own_b = ([bisect_left(cuts, end) for end in ends] for ends in (ends_a, ends_b))
        groups = [([], []) for _ in cuts]
        for side, ids, own in ((0, a.ids, own_a), (1, b, own_b)):
            for token, group in zip(ids, own):
                groups[group][side].append(token)
        return groups


def written(groups):
    return ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)


def test_tokens_of_odd_texts(texts):
    given = [None, "", " ", "a", "  a  b ", "\n\n", "<|endoftext|> x</s>", "x▁y", "a" * 900, "b" + " " * 2500 + "c", "漢字 漢字\U0001F600 é",
             "tab\tx  y   z \n k ", "\x00\x01 \x00 a", "it's so\u0085 good"]
    docs, plain = texts(*given), PlainAlignment()
    files = queries.tokenizer_file(), queries.tokenizer_file("piece_bpe_32k.model")
    found = {r.doc_id: r for r in align_tokens(docs, *files).collect()}
    for n, text in enumerate(given):
        groups = plain.groups(text)
        assert found[n].groups == written(groups) and found[n].n_groups == len(groups)
        links = Counter(a << 32 | b for own_a, own_b in groups for a in own_a for b in own_b)
        assert {link.pair: link.times for link in found[n].links} == links
    assert found[7].n_a == found[7].n_b == 0
    assert weigh_links(align_tokens(docs.limit(0), *files), {}).count() == 0


def test_very_large_groups_are_counted_by_token(texts):
    """One tokenizer is always a character ahead of the other, so a whole text is one group."""
    from dutyrisk.llm.token_alignment import Windows

    lengths = [0, 1, 2, 3]
    groups, listed, large = Windows(lengths, lengths).align([1, *[2] * 300, 3], [*[2] * 302])
    assert groups.count("|") == 1 and not listed and large == {1 << 32 | 2: 302, 2 << 32 | 2: 300 * 302, 3 << 32 | 2: 302}


def test_steps_of_an_alignment_do_not_grow_with_new_words():
    """Texts are full of words that never come again, so none may cost Python calls of its own."""
    from dutyrisk.llm.byte_level import ByteLevelTokens
    from dutyrisk.llm.token_alignment import Aligner, PieceTokens

    with open(queries.tokenizer_file(), encoding="utf-8") as a, open(queries.tokenizer_file("piece_bpe_32k.model"), "rb") as b:
        aligner = Aligner(ByteLevelTokens(a.read(), special_as_text=True), PieceTokens(b.read()))

    def calls(words):
        text, seen = " ".join([f"w{n}x" for n in words]), []
        sys.setprofile(lambda frame, event, arg: seen.append(event) if event == "call" else None)
        try:
            aligner.align(text)
        finally:
            sys.setprofile(None)
        return len(seen)

    calls(range(10))
    assert calls(range(1000, 3000)) == calls(range(100, 120))


def test_aligned_tokens(spark, folder):
    """Counts of the whole corpus, with the rare pairs joined by a shuffle."""
    docs = rows(queries.table(spark, folder, "documents").select("doc_id", "text"))
    plain = PlainAlignment()
    aligned = [(n, plain.groups(text)) for n, text in docs]
    links = [Counter((a, b) for own_a, own_b in groups for a in own_a for b in own_b) for _, groups in aligned]
    held, most = Counter(pair for found in links for pair in found), {}
    for (a, _), count in held.items():
        most[a] = max(most.get(a, 0), count)
    want = Counter(
        (n, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(found.values()),
         sum(times for pair, times in found.items() if held[pair] == most[pair[0]]),
         sum(times * held[pair] for pair, times in found.items()),
         hashlib.sha256(written(groups).encode()).hexdigest() if groups else "")
        for (n, groups), found in zip(aligned, links))
    assert Counter(rows(queries.aligned_tokens(spark, folder))) == want
    files = queries.tokenizer_file(), queries.tokenizer_file("piece_bpe_32k.model")
    few = weigh_links(align_tokens(queries.table(spark, folder, "documents"), *files), {}, frequent_pairs=50)
    assert Counter(rows(few)) == Counter((r[0], *r[4:7]) for r in want.elements())
