import random
import zlib
from array import array

from tokenizers import Tokenizer

from hearth.llm.packing import pack_histogram, pack_tokens
from hearth.llm.tokens import default_tokenizer, encoder


def test_patterns_hold_every_length_once():
    rng = random.Random(5)
    for spread in (50, 1000, 4096):
        histogram = {rng.randint(1, spread): rng.randint(1, 900) for _ in range(300)}
        placed = dict.fromkeys(histogram, 0)
        packs = pack_histogram(histogram, 4096)
        for count, pattern in packs:
            assert sum(pattern) <= 4096
            for length in pattern:
                placed[length] += count
        assert placed == histogram
        assert sum(n for n, _ in packs) <= 1.05 * sum(k * v for k, v in histogram.items()) / 4096 + 1
    assert pack_histogram({}, 4096) == []


def test_word_by_word_ids_equal_those_of_whole_texts():
    path = default_tokenizer()
    whole = Tokenizer.from_file(path)
    encode = encoder(open(path, encoding="utf-8").read()).encode
    texts = [
        "Plain words, here. It's 42x!", "ÀÉ straße İstanbul ΣΟΦΟΣ e\u0301te\u0301", "a\u00a0b\u2003c\x1fd\tend\r\n",
        "x<|endoftext|>y <|startoftext|>", "漢字かな مرحبا 🙂🙂", "a" * 500, "", "\u0308x \u00ad soft\u200bzero",
    ]
    for text in texts:
        assert encode(text.encode()) == array("I", whole.encode(text, add_special_tokens=False).ids).tobytes(), text


def test_pieces_rebuild_every_document(spark):
    texts = [(i, "word another third " * (i % 7) * 40) for i in range(60)] + [(90, "same text"), (90, "same text"), (None, None), (91, "")]
    docs = spark.createDataFrame([(d, t, 5) for d, t in texts], "doc_id long, text string, length int")
    rows = pack_tokens(docs, capacity=256).collect()
    encode = encoder(open(default_tokenizer(), encoding="utf-8").read()).encode
    want = []
    for doc, text in texts:
        ids = array("I", encode((text or "").encode())) + array("I", [2])
        want += [(doc, at, len(p := ids[at:at + 256]), zlib.crc32(p.tobytes()), len(ids)) for at in range(0, len(ids), 256)]
    assert sorted(map(str, want)) == sorted(str((r.doc_id, r.start, r.length, r.ids_crc32, r.doc_tokens)) for r in rows)
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sorted(sequences) == list(range(len(sequences)))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256
    assert pack_tokens(docs.limit(0)).collect() == []
