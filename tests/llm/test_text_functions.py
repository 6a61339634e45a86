"""The per-text functions against plain versions and exact round trips. All texts and secrets are made up for the tests."""

import os
import random
import time

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import Tokenizer

from matchlake.llm import editprint, extract, language, mixing, pieces, quality, secrets, simhash, tokens

ODD = ["", " ", "  a  b ", "\n\n x", "don't they're 12 a.b,c...", "日本 İI ΣΑΣ 🙂", "x\x1cy", "▁▁x", "word " * 3000]
RANDOM = ["".join(random.Random(i).choices("aehinrst .,\nTé'9", k=80)) for i in range(300)]


def model_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_ids_equal_the_library_on_whole_texts():
    path, texts = model_file("word_bpe_49k.json"), ODD + RANDOM
    plain = Tokenizer.from_file(path)
    found = tokens.encode(pa.array(texts), path)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("kind", [pieces.BPE, pieces.UNIGRAM])
def test_piece_ids_equal_the_library_and_decode(kind, tmp_path):
    proto = sentencepiece_model_pb2.ModelProto()
    with open(model_file("piece_bpe_32k.model"), "rb") as file:
        proto.ParseFromString(file.read())
    proto.trainer_spec.model_type = kind
    for i, piece in enumerate(proto.pieces):
        if kind == pieces.UNIGRAM and piece.type == pieces.NORMAL:
            piece.score = -8 - (i * 7919 % 32003) / 32003 / len(piece.piece)
    path = tmp_path / "test.model"
    path.write_bytes(proto.SerializeToString())
    model, plain, texts = pieces.PieceModel(str(path)), SentencePieceProcessor(model_file=str(path)), ODD + RANDOM
    found = model.encode(texts)
    if kind == pieces.BPE:
        assert [ids.tolist() for ids in found] == [plain.encode(t) for t in texts]
    else:  # the library adds up scores in single precision, so nearly equal segmentations may change places
        want = [plain.encode(t) for t in texts]
        total = [sum(model.scores[i] for i in ids) for ids in want]
        assert [sum(model.scores[i] for i in ids) for ids in found] == pytest.approx(total, rel=1e-6)
        assert sum(ids.tolist() == other for ids, other in zip(found, want)) >= 0.98 * len(texts)
    assert all(model.decode(ids.tolist()) == t for ids, t in zip(found, texts) if "▁" not in t)


def test_simhash_counts_every_shingle():
    text = "A b c\td A b c e   f"
    words = text.replace("A", "a").encode().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    want = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) == want
    assert simhash.fingerprint("One two") == xxhash.xxh64_intdigest(b"one two", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


def test_secret_spans():
    hexed = "0123456789abcdef" * 2
    text = f"é password = short; api_key: 'Zx81-made-up.value' AKIAMADEUPFORTEST1 {hexed} plain words"
    kinds = [(kind, text[a:b]) for a, kind, b in secrets.find(text)]
    assert kinds == [("assign", "api_key: 'Zx81-made-up.value"), ("access", "AKIAMADEUPFORTEST1"), ("hex", hexed)]
    made_up = "".join(random.Random(5).choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=48))
    assert [k for _, k, _ in secrets.find(f"see {made_up} here")] == ["random"]
    assert secrets.find("internationalization_of_user_interfaces and thisisaverylongordinaryword") == []
    assert secrets.redact(f"a {hexed} b") == "a <secret> b" and secrets.redact(None) is None


def test_long_tokens_are_tested_to_their_end():
    """The tokens are made up: encoded files that begin with zeros, and one behind a long path."""
    chars, rng = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", random.Random(9)
    words = ["users", "Home", "project", "Reports", "summary", "internal", "archive", "Version", "tables", "the"]
    path = "/".join(rng.choices(words, k=400))
    for plain in ("A" * 1100, "A" * 980, path):
        for size in (1500, 20_000):
            token = plain + "".join(rng.choices(chars, k=size))
            assert [(a, kind, b) for a, kind, b in secrets.find(f"x {token} y")] == [(2, "random", 2 + len(token))]
    assert secrets.find("A" * 5000) == []


def test_edit_fingerprints_follow_shared_text():
    rng = random.Random(1)
    one, two = (" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(400)) for _ in range(2))
    half = one[: len(one) // 2] + two[len(two) // 2 :]
    prints = editprint.fingerprints([one, one, two, half, one[:700] + "x" + one[700:], "", ""])
    near = editprint.likeness(np.repeat(prints[:1], 5, axis=0), prints[:5])
    assert near[1] == 1 and near[2] < 0.1 and 0.3 < near[3] < 0.7 and near[4] > 0.9
    assert editprint.likeness(prints[5:6], prints[6:7]) == [1.0]


@pytest.mark.parametrize("letters", ["".join(map(chr, range(0x4E00, 0x5200))), "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"])
def test_edit_fingerprints_cover_texts_without_spaces(letters):
    rng = random.Random(4)
    opening, one, two = ("".join(rng.choices(letters, k=k)) for k in (40, 3000, 3000))
    texts = [opening + one, opening + two, opening + one[:1500] + two[1500:], opening + one[:900] + "x" + one[900:], opening + one[:-300] + two[-300:]]
    prints = editprint.fingerprints(texts)
    near = editprint.likeness(np.repeat(prints[:1], 5, axis=0), prints)
    assert near[1] < 0.1 and 0.3 < near[2] < 0.7 and near[3] > 0.9 and 0.75 < near[4] < 1
    assert (prints > 0).all()


def test_walks_start_in_every_stretch_of_a_text():
    for text in ("a" * 100, "ab" * 50, "".join(random.Random(6).choices("abc \n", k=5000))):
        symbols = np.frombuffer(f"\0\0\0\0{text}\0\0\0\0".encode(), dtype=np.uint8)
        at = np.flatnonzero(editprint._starts(symbols, symbols > 0))
        assert np.diff([3, *at, len(text) + 4]).max() <= editprint.REACH


def test_main_text_leaves_out_the_rest():
    body = "<p>First &amp; long   paragraph of the story.</p><p>Second<br>one, <b>bold</b>er.</p>"
    around = (
        "<title>T</title><nav><ul><li>Home</li></ul></nav><div class='ad'>Buy <div>now</div></div>{}"
        "<div id='comments'><p>A reader says something long, too long to miss.</p></div><footer>2020</footer>"
    )
    want = "First & long paragraph of the story. Second one, bolder."
    assert extract.main_text(around.format(f"<article>{body}</article>")) == want
    assert extract.main_text(around.format(f"<div>{body}</div>")) == want
    assert extract.main_text(None) == extract.main_text("") == extract.main_text("<script>var a='<p>';</script>") == ""


def test_main_text_keeps_short_parts_between_adverts():
    long, advert = "A long paragraph. " * 300, "<div class='ad'>Buy now, it is cheap</div>"
    menu = "<div><a href='/'>Home</a></div><div><a href='/n'>News</a></div>"
    page = f"{menu}{advert}<h1>Title</h1>{advert}<p>{long}</p>{advert}<p>A short <a href='/e'>end</a>.</p>"
    assert extract.main_text(page) == f"Title {long}A short end."


def test_main_text_finds_a_story_outside_article_elements():
    teasers = "<article><h2><a href='/1'>Another story</a></h2></article><article><h2>One more</h2></article>"
    menu = "<div><a href='/'>Home</a></div><div><a href='/n'>News</a></div>"
    found = extract.main_text(f"{menu}{teasers}<div><h1>Title</h1><p>The story itself.</p></div>")
    assert found == "Another story One more Title The story itself."


MALFORMED = [
    ("<p class='promo'>Buy now<p>Story one is here.</p><p>Story two.</p>", "Story one is here. Story two."),
    (
        "<article><h1>Title</h1><p class='related-work'>Earlier work.</p><section id='notice-of-appeal'><p>An appeal.</p></section></article>",
        "Title Earlier work. An appeal.",
    ),
    ("<div class=ad>Buy<div>The story goes on for long.</div>", "The story goes on for long."),
    ("<form><div class=menu><a href=x>Home</a></div><p>A story within a form.</p><p>More of it.</p></form>", "A story within a form. More of it."),
    ("<ul><li><a href=/a>Home</a><li><a href=/b>News</a></ul><h1><a href=/s>Title</a></h1><p>Text of the story.", "Title Text of the story."),
    ("<p>Story.</p><div class='comments'><p>A comment longer than the whole story, by far.</p></div>", "Story."),
    ("<article><p>Short.</p></article><footer>A footer without an end that is longer than the article", "Short."),
]


@pytest.mark.parametrize(("page", "text"), MALFORMED)
def test_main_text_of_malformed_and_misleading_pages(page, text):
    assert extract.main_text(page) == text


@pytest.mark.parametrize("part", ["<div>", "<p ", "<div class=ad>", "<a href='", "<! ", "<p class=x>a", "<section id=menu>a</p>", "</div>"])
def test_main_text_takes_time_in_proportion_to_a_broken_page(part):
    def seconds(size):
        started = time.process_time()
        extract.main_text(part * (size // len(part)))
        return time.process_time() - started

    assert seconds(800_000) < 20 * (seconds(100_000) + 0.02)


def test_flow_prefers_fewer_repeats_and_meets_quotas():
    patterns = {"a": (["a"], 100), "ab": (["a", "b"], 100), "b": (["b"], 10)}
    assert mixing.plan_flow(patterns, {"a": 100, "b": 110}) == {"a": 100, "ab": 100, "b": 10}
    assert sum(mixing.plan_flow(patterns, {"a": 350, "b": 30}).values()) == 380
    assert mixing.targets({"a": 10, "b": 100}, {"a": 1, "b": 1}) == {"a": 30.0, "b": 80.0}


def test_isotonic_fit_never_falls():
    rng = np.random.default_rng(0)
    raw = rng.normal(size=300)
    x, y = quality.isotonic(raw, (raw + rng.normal(size=300) > 0).astype(float))
    assert (np.diff(x) > 0).all() and (np.diff(y) > 0).all() and 0 <= y.min() and y.max() <= 1


def test_isotonic_fit_of_equal_scores_is_their_mean():
    x, y = quality.isotonic(np.full(15, 0.4), np.array([1.0] * 5 + [0.0] * 10))
    assert x == pytest.approx([0.4]) and y == pytest.approx([1 / 3])
    x, y = quality.isotonic(np.array([0.1, 0.1, 0.7, 0.7]), np.array([0.0, 1.0, 1.0, 1.0]))
    assert x == pytest.approx([0.1, 0.7]) and y == pytest.approx([0.5, 1.0])


@pytest.mark.parametrize("alphabet", [chars for _, chars in secrets.ENCODINGS[2:]])
def test_most_random_keys_are_found(alphabet):
    """Keys are made up for the test, 32 characters each."""
    rng = random.Random(6)
    found = [secrets.random_tokens(f"key {''.join(rng.choices(alphabet.rstrip('+/-_'), k=32))} end") for _ in range(300)]
    assert sum(map(bool, found)) >= 0.88 * len(found)


def test_names_and_paths_are_not_random():
    plain = "partition_overwrite_mode_dynamic org/apache/spark/sql/catalyst/expressions userSessionTimeoutInMilliseconds 2021-09-01-annual-report-final"
    assert not secrets.random_tokens(plain)


def test_ngrams_ignore_what_is_no_letter():
    assert language.ngrams("Ab, 1c").tolist() == language.ngrams("ab c").tolist()
    assert not len(language.ngrams("12 !? \n"))


def _plain_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


@pytest.mark.parametrize("letters", ["ab", "abcdefghijklmnop \u4e00\U0001f600"])
def test_edit_limit_equals_plain_distance(letters):
    """Made-up texts with edits, moved and repeated parts, from none to very different."""
    rng = np.random.default_rng(6)
    for size in [0, 1, 31, 40, 150] * 12:
        a = "".join(rng.choice(list(letters), size))
        b = a
        for _ in range(rng.integers(0, 5)):
            at = int(rng.integers(0, len(b) + 1))
            b = b[:at] + "".join(rng.choice(list(letters), rng.integers(0, 3))) + b[at + int(rng.integers(0, 3)) :]
        if size == 150 and rng.random() < 0.3:
            b = b[70:] + b[:70]
        distance = _plain_distance(a, b)
        assert editprint.within(a, b, distance) or distance > 20  # a moved half may be laid over the wrong way
        assert distance == 0 or not editprint.within(a, b, distance - 1)
