"""Token counts, codecs and files against the tokenizer libraries; page text by hand-worked cases."""

import os
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from meteolake.llm import token_blocks as blocks
from meteolake.llm.html_text import page_text, visible_text
from meteolake.llm.sentencepiece_codec import PieceCodec, PieceModel, decode_pieces, encode_pieces
from meteolake.llm.token_counts import ChunkCounter, token_count
from meteolake.session import work_dir

ODD_TEXTS = [
    None, "", " ", "  a  b  ", "\n\n x", "日本語 テスト", "a　b", "<s> </s> <unk>", "▁x ▁▁ y", "tab\tx", "e\u0301 é", "\x00x\x1cy\x85z", "😀😀 ok",
    "a" * 300, "Hello, WORLD's end. " * 700, "x\r\ny <|endoftext|> z",
]


@pytest.fixture(scope="module")
def piece_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def pieces(piece_file):
    return sentencepiece.SentencePieceProcessor(model_file=piece_file)


def test_spliced_counts_are_those_of_whole_texts(piece_file, pieces):
    with open(piece_file, "rb") as file:
        counter = ChunkCounter(file.read(), 90, 8)
    texts = [t or "" for t in ODD_TEXTS] + ["no" * 400 + " gap " + "é" * 500, " " * 700, "ab cd  ef " * 90]
    assert counter.count([t.encode() for t in texts]) == [len(pieces.encode(t)) for t in texts]


def test_token_counts_and_round_trip(spark, piece_file, pieces):
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(ODD_TEXTS)], "doc_id long, text string, ids int")
    encoded = docs.select("doc_id", "text", token_count("text", piece_file).alias("n"), encode_pieces("text", piece_file).alias("ids"))
    for r in encoded.withColumn("back", decode_pieces("ids", piece_file)).collect():
        assert r.ids == pieces.encode(r.text or "") and r.n == len(r.ids)
        assert r.back == (r.text or "").replace("▁", " ")
    assert docs.limit(0).select(encode_pieces("text", piece_file)).count() == 0


def test_decoding_joins_pieces_like_the_library(piece_file):
    with open(piece_file, "rb") as file:
        codec = PieceCodec(file.read())
    rng = np.random.default_rng(5)
    # Made-up ids, many of them single bytes that form no valid text.
    lists = [[int(i) for i in rng.integers(3, limit, rng.integers(0, 9))] for limit in (259, 32_000) for _ in range(200)]
    assert codec.decode(pa.array(lists, pa.list_(pa.int32()))) == codec.tokenizer.decode_batch(lists)
    assert codec.decode(pa.array([None, [], [None, -4, 99_999_999]], pa.list_(pa.int32()))) == [None, "", ""]


def test_codec_needs_no_correction(piece_file):
    with open(piece_file, "rb") as file:
        codec = PieceCodec(file.read())
    codec.encode([t.encode() for t in ODD_TEXTS if t])
    assert codec.differing == 0


def test_encoded_ids_are_the_rebuilt_pipelines_own(piece_file, monkeypatch):
    with open(piece_file, "rb") as file:
        codec = PieceCodec(file.read())
    monkeypatch.setattr(type(codec.reference), "encode", lambda self, texts, **_: [[1] if t == "wrong" else codec.tokenizer.encode(t, add_special_tokens=False).ids for t in texts])
    ids = codec.encode([b"some wrong words"]).to_pylist()[0]
    assert codec.differing == 1 and ids == [*codec.tokenizer.encode("some").ids, 1, *codec.tokenizer.encode("words").ids]


def test_words_encoded_in_groups_have_their_own_ids():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    whole = lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    words = ["it's", "a|b", "|", "||", "Été.", "x<|endoftext|>", "日本", "\x85", "\u3000", "end", "'s", "¦", "｜"] + [f"w{k}," for k in range(300)]
    texts = ["", " ", *words, " \t".join(words) + "\n", " ".join(words[::-1]), "a|b"]
    encode = blocks.WordEncoder(whole, remembered=50, group=7)
    for some in (texts[:9], texts, texts[::-1]):
        ids, sizes = encode(pa.array(some))
        assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == whole(some)
    ids, sizes = blocks.WordEncoder(lambda texts: [[1, 2]] * len(texts))(pa.array(["a b", "c"]))
    assert (ids.tolist(), sizes.tolist()) == ([1, 2] * 3, [4, 2])


def _message(*fields):
    """A protocol buffer message of (number, value) fields."""
    out = b""
    for number, value in fields:
        if isinstance(value, int):
            out += bytes([number << 3 & 127 | (128 if number > 15 else 0), *([number >> 4] if number > 15 else []), value])
        elif isinstance(value, float):
            out += bytes([number << 3 | 5]) + np.float32(value).tobytes()
        else:
            out += bytes([number << 3 | 2, len(value)]) + value
    return out


def test_unigram_model_matches_the_library():
    # A made-up vocabulary; the byte pieces are needed for the fallback.
    vocabulary = [("<unk>", 0.0, 2), ("▁a", -1.0, 1), ("▁", -2.0, 1), ("a", -2.5, 1), ("b", -2.5, 1), ("ab", -3.0, 1), ("▁ab", -3.2, 1), ("ba", -2.9, 1)]
    vocabulary += [(f"<0x{k:02X}>", 0.0, 6) for k in range(256)]
    raw = b"".join(_message((1, _message((1, p.encode()), (2, s), (3, k)))) for p, s, k in vocabulary)
    raw += _message((2, _message((3, 1), (35, 1)))) + _message((3, _message((1, b"identity"), (3, 1), (4, 0))))
    library = sentencepiece.SentencePieceProcessor(model_proto=raw)
    tokenizer = PieceModel.parse(raw).tokenizer()
    for text in ("a ab ba", "abba  b", "aé", "b"):
        assert tokenizer.encode(text, add_special_tokens=False).ids == library.encode(text)


@pytest.mark.parametrize("size", [0, 1, 1023, 1024, 1025, 5000])
def test_token_file_round_trip(tmp_path, size):
    ids = np.random.default_rng(size).integers(0, 50_000, size).astype(np.uint32)
    ids[::97] = 4_294_967_295 if size % 2 else 3
    writer = blocks.TokenFileWriter(str(tmp_path / "ids"))
    cut = size // 3
    writer.add([5, None], ids[:cut], np.array([cut, 0]))
    writer.add([9], ids[cut:], np.array([size - cut]))
    writer.close()
    file = blocks.TokenFile(str(tmp_path / "ids"))
    found = list(file.documents())
    assert [(f[0], f[1]) for f in found] == [(5, 0), (None, cut), (9, cut)]
    assert np.array_equal(np.concatenate([f[2] for f in found]), ids)
    assert np.array_equal(file.ids(size // 2, size), ids[size // 2 :])
    assert [p.name for p in tmp_path.iterdir()] == ["ids"]


@pytest.mark.parametrize("by_word", [True, False])
def test_token_files_hold_all_documents_in_order(spark, by_word):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [(k * 7 % 97, t, 1) for k, t in enumerate(ODD_TEXTS * 3)]
    docs = spark.createDataFrame([*rows, (None, "no id", 1)], "doc_id long, text string, start int").repartition(5)
    files = blocks.write_token_files(docs, work_dir(spark, "token-test"), path, 2, by_word)
    found = sorted(blocks.read_token_files(spark, files).collect(), key=lambda r: r.start)
    tokenizer, start = Tokenizer.from_file(path), 0
    for r, (name, text, _) in zip(found, [(None, "no id", 1), *sorted(rows, key=lambda r: r[0])], strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (r.doc_id, r.start, r.n_tokens) == (name, start, len(ids))
        assert r.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    none = blocks.write_token_files(docs.limit(0), work_dir(spark, "token-test"), path, 2, by_word)
    assert blocks.read_token_files(spark, none).count() == 0


PAGES = {
    "": "",
    "<p>One<p>Two <b>bold</b>\n text<br>next": "One\n\nTwo bold text\nnext",
    "<title>no</title><script>var a='<p>'</script><div hidden>no</div><div style='color:red; display:none'>no</div>yes": "yes",
    "<ul><li>a<li>b<ol start=3><li>c<li>d</ol></ul>after": "- a\n- b\n  3. c\n  4. d\n\nafter",
    "<table><tr><th>Name<th>N<tr><td>alpha<td>1<tr><td>b<td>22</table>": "Name   N\nalpha  1\nb      22",
    "<div>a</div><div>b &lt;c&gt; &eacute;</div>": "a\nb <c> é",
    "<pre>x\n  y</pre>z": "x\n  y\n\nz",
    "</p></div>stray <unknown>kept</unknown>": "stray kept",
    "a <!-- no --> b": "a b",
    "<html><head><title>no</title><p>Text": "Text",
    "<head><meta charset=utf-8> <style>no</style>\n text <b>more</b>": "text more",
    "<head><title>no</title><script>no</script></head><body>yes": "yes",
    "<head><noscript><p>no</p></noscript><template><p>no</p></template><div>yes</div>": "yes",
}


def test_page_layout():
    assert {html: page_text(html) for html in PAGES} == PAGES


def test_deep_and_long_pages(spark):
    deep, long = "<div>" * 5000 + "x", "<p>word " * 20_000
    pages = spark.createDataFrame([(deep,), (long,), (None,), ("<p",)], "html string")
    texts = [r[0] for r in pages.select(visible_text("html")).collect()]
    assert texts[0] == "x" and texts[1].count("word") == 20_000 and texts[2] == ""


def test_hidden_parts_stay_hidden_at_any_depth():
    deep = "<span>" * 5000 + "<script>no()</script>seen<b hidden>not<i>this</i></b>" + "</span>" * 5000 + "<p>after"
    assert page_text(deep) == "seen\n\nafter"
    assert page_text("<section>" * 50_000 + "x" + "</section>" * 50_000).strip() == "x"


def test_comments_without_an_end_show_nothing():
    start = time.perf_counter()
    assert page_text("<p>a</p>" + "<!-- b <p>" * 100_000) == "a"
    assert time.perf_counter() - start < 1
    assert page_text("<script><!-- x()</script><p>a<!-- b --><p>c") == "a\n\nc"


def test_tables_line_up_after_long_and_spanning_cells():
    long = "x" * 60
    page = f"<table><tr><td>{long}<td>b<td>c<tr><td>a<td>bb<td>cc<tr><td colspan=2>wide<td>d</table>"
    assert page_text(page).split("\n") == [f"{long}  b   c", f"{'a':60}  bb  cc", f"{'wide':64}  d"]


def test_form_fields_show_what_a_browser_shows():
    options = "<option>one<option selected>two<option>three"
    assert page_text(f"a <select>{options}</select> b <textarea>c\n d</textarea>") == "a two b c\n d"
    assert page_text("<select><optgroup><option>one<option>two</select>") == "one"
    assert page_text(f"<select multiple>{options}</select><select></select>") == "one two three"
