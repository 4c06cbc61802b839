"""Operators that read each text alone, against their plain definitions."""

from __future__ import annotations

import json
import random
import re

import pytest
from tokenizers import AddedToken, Tokenizer, decoders, models, pre_tokenizers

from adlens.llm import bpe, licenses, main_text, pii


# --- license notices -------------------------------------------------------------------

def test_license_names_are_found_wherever_they_stand():
    names = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    draw, scan = random.Random(1), licenses.NoticeScanner()
    for _ in range(2000):
        text = "".join(draw.choice(("MIT", "license", "License", "apache", "general", "public", "mi", "s", "été", "licenses"))
                       + draw.choice((" ", "\n", ", ", "-", "_")) for _ in range(draw.randrange(25)))
        words = re.findall(r"[a-z0-9\u0080-\U0010FFFF]+", text.lower())
        starts = {(i, label) for name, label in names.items() for i in range(len(words))
                  if words[i:i + name.count(" ") + 1] == name.split()}
        n, n_base, first, last, base, labels, score, _ = scan(text)
        at = [i for i, _ in starts]
        assert (n, n_base, first, last) == (len(words), len(at), min(at, default=None), max(at, default=None)), text
        assert base == ",".join(sorted({label for _, label in starts}))
        assert set(filter(None, base.split(","))) <= set(labels.split(",")) and (score == 1 or not at)


def test_misspelt_notices_are_found_with_their_place():
    text = "Intro. Permision is hereby granted, free of charge, to any persom obtaining a copy of it."
    *_, base, labels, score, spans = licenses.NoticeScanner()(text)
    assert (base, labels, spans) == ("", "mit", "mit:1:14:2")
    assert 0.9 < score < 1


# --- personal data -----------------------------------------------------------------------

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plainly_valid(kind: str, found: str) -> bool:
    digits = [int(c) for c in found if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def test_base_spans_follow_their_patterns():
    draw = random.Random(2)
    parts = ["a", "b.c", "@", ".", "-", " ", "+", "1", "25", "4111 1111 1111 1111", "10.0.0.1", "256", "(", ")", "é", "@x.org",
             "+44 20 7946 0958", "0"]
    for _ in range(5000):
        text = "".join(draw.choices(parts, k=draw.randrange(14)))
        want = [(kind, *m.span()) for kind, pattern in PLAIN.items() for m in re.finditer(pattern, text)
                if plainly_valid(kind, m[0])]
        assert list(pii.base_spans(text)) == want, text


def test_check_digits_and_context_decide():
    # Made-up account and identity numbers.
    assert pii.joined(pii.all_spans("account GB82 WEST 1234 5698 7654 32")) == "iban:8:35"
    assert pii.all_spans("account GB83 WEST 1234 5698 7654 32") == []
    assert pii.joined(pii.all_spans("SSN 123-45-6789")) == "identity:4:15"
    assert pii.all_spans("part 123-45-6789") == []
    assert pii.masked("Mail a@b.org or +44 20 7946 0958.") == "Mail <email> or <phone>."


def test_account_numbers_end_where_their_country_says():
    # Made-up account numbers.
    for number in ("AT61 1904 3002 3457 3201", "BE68539007547034", "GB82 WEST 1234 5698 7654 32", "NO93 8601 1117 947"):
        for after in ("", " now", " BIC", " EUR", " BANK 2024", " AT61 1904 3002 3457 3201"):
            want = after.replace("AT61 1904 3002 3457 3201", "<iban>")
            assert pii.masked(number + after) == "<iban>" + want, number + after
    assert pii.all_spans("BE68539007547034EUR") == []


# --- byte-level BPE -------------------------------------------------------------------------

@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    """A small vocabulary made up for this test."""
    merges = [("t", "h"), ("th", "e"), ("Ġ", "the"), ("Ġ", "a"), ("i", "n"), ("in", "g"), ("Ã", "©"), ("1", "2"), ("Ġ", "Ġ")]
    letters = list(bpe.byte_letters().values())
    tokens = [*letters, *(a + b for a, b in merges)]
    found = Tokenizer(models.BPE({token: i for i, token in enumerate(tokens)}, merges))
    found.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    found.decoder = decoders.ByteLevel()
    found.add_special_tokens([AddedToken("<|end|>", normalized=False)])
    return found


def test_fragments_encode_like_whole_words(tokenizer):
    codec, draw = bpe.Codec(tokenizer.to_str()), random.Random(3)
    parts = ["the", " the", "a", "thing", "é", "12", "'ll", "  ", "\n", "<|end|>", "中", "\U0001F600", "\x00", "_", "̃"]
    for _ in range(3000):
        text = "".join(draw.choices(parts, k=draw.randrange(20)))
        want = tokenizer.encode(text, add_special_tokens=False).ids
        ids = codec.encode(text)
        assert ids.tolist() == want, text
        assert codec.decode(ids) == tokenizer.decode(want, skip_special_tokens=False) == text
    assert json.loads(codec.definition)["model"]["type"] == "BPE"


# --- main text --------------------------------------------------------------------------------

BODY = "This sentence is long enough to be the text of an article, and it says so &amp; more. " * 3


@pytest.mark.parametrize("page", [
    "<nav><a href=/>Home</a></nav><article><h1>Title</h1><p>{0}<p>{0}</article><div class=comments><p>{0}</div>",
    "<div id=menu><a href=/>Home</a></div><div><h1>Title</h1><div><p>{0}</p><p>{0}</p></div></div><footer>{0}</footer>",
    "<title>T</title><script>var a = '<p>';</script><main><h1>Title</h1>\n<p>{0}</p><form>{0}</form><p>{0}</main><aside>{0}",
])
def test_article_without_its_surroundings(page):
    body = BODY.replace("&amp;", "&").strip()
    assert main_text.main_text(page.format(BODY))[0] == f"Title\n{body}\n{body}"


def test_uneven_parts_of_an_article_all_stay():
    body = BODY.replace("&amp;", "&").strip()
    part = lambda n: "<div>" + f"<p>{BODY}</p>" * n + "</div>"
    assert main_text.main_text(part(10) + part(2))[0].split("\n") == [body] * 12
    assert main_text.main_text(f"<p>{BODY}</p>" + part(10))[0].split("\n") == [body] * 11


@pytest.mark.parametrize("page", [
    "<div class=content-sidebar-wrap><article><p>{0}<p>{0}</article></div><div class=sidebar><p>{0}</div>",
    "<div class=content-sidebar-wrap><main><p>{0}<p>{0}</main></div>",
    "<div class=content-sidebar-wrap><p>{0}<p>{0}</div><div class=sidebar><p>{0}</div>",
    "<article><p>{0}<section id=related-work><p>{0}</section><div class=ad>{0}</div></article>",
    "<article><p>{0}<p>{0}</article><div id=comments><article class=comment><p>{0}<p>{0}<p>{0}<p>{0}</article></div>",
])
def test_names_alone_drop_no_article(page):
    body = BODY.replace("&amp;", "&").strip()
    assert main_text.main_text(page.format(BODY))[0] == f"{body}\n{body}"
    assert main_text.main_text(f"<article><h2 id=login>Login</h2><p>{BODY}</article>")[0] == f"Login\n{body}"


@pytest.mark.parametrize("page", [
    "<div><a href=/>Home</a> <a href=/n>News</a></div><div>{0}</div><div>{0}</div><div>Copyright 2020 Foo Inc.</div>",
    "<div><a href=/>Home</a> <a href=/n>News</a></div><div><p>{0}<p>{0}</div><div>Copyright 2020 Foo Inc.</div>",
    "<div><a href=/>Home</a></div><div><div><p>{0}</div><div><a href=/n>More</a></div><div><p>{0}</div></div><div>Foo Inc.</div>",
])
def test_plain_pages_give_the_article_alone(page):
    body = BODY.replace("&amp;", "&").strip()
    assert main_text.main_text(page.format(BODY))[0] == f"{body}\n{body}"


def test_titles_prices_and_cells_stay():
    body = BODY.replace("&amp;", "&").strip()
    assert main_text.main_text(f"<main><h1>Title</h1><article><p>{BODY}</article></main>")[0] == f"Title\n{body}"
    assert main_text.main_text(f"<article><p>{BODY}<div class=share-price>12.30</div></article>")[0] == f"{body}\n12.30"
    assert main_text.main_text(f"<article><p>{BODY}<div class=share-buttons>Tell all</div></article>")[0] == body
    table = "<table><tr><td>alpha</td><td>beta</td></tr></table>"
    assert main_text.main_text(f"<article><p>{BODY}{table}</article>")[0] == f"{body}\nalpha\nbeta"


def test_any_markup_is_read():
    draw = random.Random(4)
    parts = ["<", "!", "[", "<!--", "-->", "<![", "<?", "</", "<p>", "</div>", "<div>", "<td>", "<tr>", "<script>",
             "&#x110000;", "&#xD800;", "text", "'", '"', "<a href='", ">", "<br/>", "<article>", "<textarea>", "\x00"]
    for _ in range(5000):
        text, size = main_text.main_text("".join(draw.choices(parts, k=draw.randrange(15))))
        assert len(text) == size and text.encode() is not None
    assert main_text.main_text("<div>" * 20_000 + "deep") == ("deep", 4)
