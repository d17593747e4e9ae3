"""Decontamination, page text, tokens, pieces, languages and toxicity on small made-up rows."""

import os
import random

import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flowlens.llm import decontamination, html_text, jobs, language_id, piece_encoding, token_counts, toxicity

from samples import by_id, copies_and_overlaps, frame, words

VOCABULARY, MODEL = (os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
#: Texts that tokenizers treat in special ways.
ODD = {900: "<|endoftext|> and <s> text</s>", 901: "  two  spaces   \n\n\ttabs ", 902: "don't DON'T we'll ’s", 903: "日本語 🙂🙂 ñandú",
       904: "a" * 3000, 905: " " * 700, 906: "x y z \r\n", 907: "1234567890 3.14 -- ***", 908: "▁ under ▁▁"}


def test_benchmark_passages_are_found_in_any_order(spark):
    item, other = words(1, 40, 5000), words(2, 30, 5000)
    docs = {1: " ".join(words(3, 200, 5000) + item), 2: " ".join(item[20:] + words(4, 50, 5000) + item[:20]), 3: " ".join(item[:15] + words(5, 90, 5000)),
            4: ", ".join(item).upper(), 5: None, 6: "", 7: " ".join(words(6, 300, 5000)), 8: "tiny item", 9: "tiny other item"}
    items = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(other)), (3, None), (4, ""), (5, "tiny item")], "item_id long, text string")
    for block_bytes in (16_000_000, 100):
        found = decontamination.benchmark_matches(frame(spark, docs), items, block_bytes=block_bytes)
        assert {(r.doc_id, r.item_id, r.coverage) for r in found.collect()} == {(1, 1, 1.0), (2, 1, 1.0), (4, 1, 1.0), (8, 5, 1.0)}
    assert {r.doc_id for r in decontamination.without_benchmark(frame(spark, docs), items).collect()} == {3, 5, 6, 7, 9}
    assert decontamination.without_benchmark(frame(spark, docs), items.limit(0)).count() == len(docs)


def plain_cover(item: list[str], text: list[str], least: int) -> int:
    """Greedy string tiling by comparing every pair of places."""
    item, text, covered = [*item], [*text], 0
    while True:
        best = (0, 0, 0)
        for a in range(len(item)):
            for b in range(len(text)):
                n = 0
                while a + n < len(item) and b + n < len(text) and item[a + n] == text[b + n] is not None:
                    n += 1
                best = max(best, (n, -a, -b))
        n, a, b = best[0], -best[1], -best[2]
        if n < least:
            return covered
        item[a:a + n], text[b:b + n] = [None] * n, [False] * n
        covered += n


def test_tiling_equals_a_plain_one_in_any_script(spark):
    # texts made up for the test, as lists of words or letters, with reordered and broken passages
    draw, docs, items, want = random.Random(8), {}, [], set()
    scripts = {"latin": ([f"wort{k}é" for k in range(60)], " "), "greek": (["".join(draw.choices("αβγδεσ", k=5)) + "ς" for _ in range(60)], " "), "chinese": ([chr(0x4E00 + k) for k in range(60)], "")}
    for s, (letters, between) in enumerate(scripts.values()):
        item = draw.choices(letters, k=24)
        items.append((s, between.join(item).upper() + "。"))
        for k in range(12):
            cut = draw.randrange(3, 20)
            text = draw.choices(letters, k=10) + item[cut:] + draw.choices(letters, k=k) + item[:cut - k % 3] + draw.choices(letters, k=5)
            docs[100 * s + k] = "“" + between.join(text) + "”"
            if (n := plain_cover([w.upper() for w in item], [w.upper() for w in text], 4)) >= 12:
                want.add((100 * s + k, s, n, 24))
    got = decontamination.benchmark_matches(frame(spark, docs), spark.createDataFrame(items, "item_id long, text string"))
    assert {tuple(r[:4]) for r in got.collect()} == want and len(want) > 20


def test_page_text_without_what_stands_around_it(spark):
    def page(body: str, extra: str = "") -> str:
        return (f"<html><head><title>T</title><style>p {{}}</style></head><body><nav><a href='/'>Home</a></nav><div class='cookie-notice'>Accept?</div>"
                f"<div id='main12'><article class='post'><h1>Head &amp; line</h1>{body}</article>{extra}</div>"
                f"<div class='comments'><p>First reader comment</p></div><aside>More</aside><footer>Imprint</footer><script>var a = '<p>no</p>';</script></body></html>")

    body = "<p>One   <b>bold</b>\n text &lt;here&gt;.</p><p>Two<br>lines " + "and more words " * 20 + "</p>"
    pages = [(1, "http://a.example/1", page(body)), (2, "http://a.example/2", page("<p>Short.</p>")), (3, "http://b.example/", None), (4, None, ""),
             (5, "nonsense", "plain words only"), (6, "http://a.example/6", page("<p>Cut off</p><p>inside a ta") .split(" ta")[0] + " <a href=")]
    got = by_id(html_text.main_texts(spark.createDataFrame(pages, "page_id long, url string, html string")), "url", "text", "n_chars")
    assert got[1][1] == "Head & line\nOne bold text <here>.\nTwo lines " + " ".join(["and more words"] * 20)
    assert got[2][1] == "Head & line\nShort." and got[3][1:] == got[4][1:] == ("", 0) and got[5][1] == "plain words only"
    assert got[6][1] == "Head & line\nCut off\ninside a" and got[1][2] == len(got[1][1])


def test_documents_without_an_id_are_judged_too(spark):
    # texts made up for the test
    leak = " ".join(words(1, 40, 5000))
    docs = spark.createDataFrame([(None, "You are an idiot and a loser"), (None, leak), (None, "a quiet day"), (None, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    items = spark.createDataFrame([(1, leak)], "item_id long, text string")
    assert {r.text for r in toxicity.without_toxic(docs, labels).collect()} == {leak, "a quiet day", None}
    assert {r.text for r in decontamination.without_benchmark(docs, items).collect()} == {"You are an idiot and a loser", "a quiet day", None}


def test_whole_articles_in_marked_frames(spark):
    # pages made up for the test
    long = "and more words " * 40
    article = f"<article class='post'><header class='entry-header'><h1>Title</h1></header><p>Lead</p><div class='body'><p>{long}</p></div></article>"
    around = "<nav>Home</nav><div class='comments'><article><p>A reader</p></article></div><footer>Imprint</footer>"
    pages = [f"<body>{article}{around}</body>", f"<body class='has-sidebar'>{article}{around}</body>",
             f"<body><div class='content no-sidebar'>{article}</div>{around}</body>", f"<body><form id='search'>{article}{around}</form></body>",
             f"<body><form><div><h1>Title</h1><p>Lead</p><div><p>{long}</p></div></div>{around}</form></body>"]
    rows = [(k, f"http://{k}.example/", page) for k, page in enumerate(pages)]
    got = by_id(html_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")), "text")
    assert got == {k: f"Title\nLead\n{long.strip()}" for k in range(len(pages))}


def test_article_parts_stay_and_foreign_parts_go(spark, monkeypatch):
    # pages made up for the test
    long = ("and more words " * 40).strip()
    pages = {
        f"<article><div class='entry-header'><h1>Title</h1></div><p>{long}</p></article>": f"Title\n{long}",
        f"<main><header><h1>Title</h1></header><p>{long}</p></main>": f"Title\n{long}",
        f"<article><div><header><h1>Title</h1></header></div><p>{long}</p></article>": f"Title\n{long}",
        f"<article><p>{long}</p><section id='related-work'><p>Kept</p></section><section class='related-posts'><p>Gone</p></section></article>": f"{long}\nKept",
        f"<article><p>{long} <button>Share now</button>end</p><label>Stray</label><p class='advert'>Buy now</p><p>Last</p></article>": f"{long} end\nLast",
        f"<article><p title=it's>First</p><p>{long} <a href=x'y>link</a></p></article>": f"First\n{long} link",
        f"<body class=comments-open><article>{long}</article><ol class=comment-list><li>Me too<li>No</ol></body>": long,
        f"<article><p>a<p class=ad>Gone<p>{long} 1 < 2 > 0</article>": f"a\n{long} 1 < 2 > 0",
        "<p>" + "x" * 2_000_000 + "<": "x" * 2_000_000 + "<",
    }
    rows = [(k, f"http://{k}.example/", page) for k, page in enumerate(pages)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'own' as host", "'own' as path", "'own' as part")
    assert by_id(html_text.main_texts(table), "text") == dict(enumerate(pages.values()))
    monkeypatch.setattr(html_text, "MAX_PATHS", 1)  # as with more hosts than are sent to every task
    assert by_id(html_text.main_texts(table), "text") == dict(enumerate(pages.values()))
    assert html_text.main_texts(table.limit(0)).count() == 0


def test_token_counts_equal_the_library(spark):
    docs = copies_and_overlaps() | ODD
    library = Tokenizer.from_file(VOCABULARY)
    want = {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in docs.items()}
    got = by_id(token_counts.token_counts(frame(spark, docs), VOCABULARY), "n_bytes", "n_tokens", "over_limit")
    assert got == {i: (len((docs[i] or "").encode()), n, n > 1024) for i, n in want.items()}


def test_pieces_equal_the_library_and_decode_to_the_text(spark):
    docs = copies_and_overlaps() | ODD
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    got = {r.doc_id: r for r in piece_encoding.encoded(frame(spark, docs), MODEL).collect()}
    assert {i: r.piece_ids for i, r in got.items()} == {i: library.encode(t or "") for i, t in docs.items()}
    assert {i for i, r in got.items() if not r.restored} == {908}
    assert all(r.text == docs[i] and r.n_pieces == len(r.piece_ids) for i, r in got.items())


def test_pieces_are_final_before_the_text_ends():
    with open(MODEL, "rb") as file:
        coder = piece_encoding.PieceCoder(file.read())
    text = "".join(words(9, 2000))
    parts = list(coder.stream(text))
    assert len(parts) > 20 and max(map(len, parts)) < 200
    assert [i for p in parts for i in p] == coder.encode("_" + text).tolist()[-sum(map(len, parts)):]


def test_words_next_to_signs_are_searched_once(monkeypatch):
    with open(MODEL, "rb") as file:
        coder = piece_encoding.PieceCoder(file.read())
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    searched = []
    monkeypatch.setattr(coder.known, "encode", lambda word: searched.append(word) or coder.word(word))
    for text in ("end end. end, end! end.", "сад, end! сад.", "end  сад"):
        assert coder.encode(text).tolist() == library.encode(text)
    assert searched == [" end", ".", ",", "!", " сад", "  сад"]


def test_frequent_words_stay_known(monkeypatch):
    with open(MODEL, "rb") as file:
        coder = piece_encoding.PieceCoder(file.read())
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    monkeypatch.setattr(piece_encoding, "MOST_KNOWN", 4)
    for text in ("often one two", "often three four", "often five six", "often one two"):
        assert coder.encode(text).tolist() == library.encode(text)
        assert " often" in coder.known and len(coder.known) + len(coder.known.older) <= 6


def test_long_strings_are_searched_in_windows():
    with open(MODEL, "rb") as file:
        coder = piece_encoding.PieceCoder(file.read())
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    for text in ("".join(words(9, 2000)), "a" * 3001, "🙂ab" * 400):
        assert [i for part in coder.stream(piece_encoding.SPACE + text) for i in part] == library.encode(text)


def _sentences(syllables: str, count: int, seed: int) -> list[str]:
    draw = random.Random(seed)
    return [" ".join("".join(draw.choices(syllables.split(), k=draw.randint(1, 3))) for _ in range(draw.randint(5, 40))) for _ in range(count)]


def test_languages_of_unseen_texts(spark):
    # two languages made up for the test, which share some syllables
    kinds = {"aa": "ka to mi ren sol", "bb": "schu gru to pfe ren"}
    rows = [(k, t, lang) for lang, s in kinds.items() for k, t in enumerate(_sentences(s, 300, len(lang + s)), 1000 * (lang == "bb"))]
    docs = spark.createDataFrame([*rows, (5000, None, "aa"), (5001, "12 !?", "bb"), (5002, "", None)], "doc_id long, text string, lang string")
    network = language_id.learn_languages(docs.where("doc_id % 3 != 0"))
    got = by_id(language_id.languages(docs, network), "lang_pred", "score")
    unseen = [(got[i][0], lang) for i, _, lang in rows if i % 3 == 0]
    assert sum(a == b for a, b in unseen) >= 0.95 * len(unseen)
    assert all(got[i] == ("und", 0.0) for i in (5000, 5001, 5002)) and all(0 <= s <= 1 for _, s in got.values())
    assert language_id.learn_languages(docs.limit(0)) is None
    assert {r.lang_pred for r in language_id.languages(docs, None).collect()} == {"und"}


def test_toxic_texts_and_exceptions(spark):
    # texts and labels made up for the test
    clean = _sentences("ka to mi ren sol", 200, 1)
    toxic = [f"{t} zorgblat {t}" for t in _sentences("ka to mi ren sol", 60, 2)]
    docs = dict(enumerate([*clean, *toxic])) | {900: None, 901: "", 902: "You are an 1d1ot and a l0ser", 903: "an ідіоt, a mоron", 904: "a pigeon and a clownfish in the garbage truck"}
    labels = spark.createDataFrame([(i, int(i >= 200)) for i in range(260) if i % 4], "doc_id long, toxic int")
    lexicon = toxicity.learn_lexicon(frame(spark, docs), labels)
    got = by_id(toxicity.toxicity_scores(frame(spark, docs), lexicon), "score", "predicted")
    assert all(got[i][1] == (i >= 200) for i in range(260))
    assert [got[i][1] for i in range(900, 905)] == [0, 0, 1, 1, 0] and all(0 <= s <= 1 for s, _ in got.values())
    assert toxicity.without_toxic(frame(spark, docs), labels.limit(0)).where("doc_id between 902 and 904").count() == 1


def test_short_insults_are_learned_and_longer_words_left_alone(spark):
    # texts and labels made up for the test
    clean = [f"{t} zogar" for t in _sentences("ka to mi ren sol", 100, 1)]
    toxic = [f"{t} zog {t}" for t in _sentences("ka to mi ren sol", 40, 2)]
    docs = dict(enumerate([*clean, *toxic])) | {900: "ka trashumant piglets", 901: "they are idiotic losers"}
    lexicon = toxicity.learn_lexicon(frame(spark, docs), spark.createDataFrame([(i, int(i >= 100)) for i in range(0, 140, 2)], "doc_id long, toxic int"))
    got = by_id(toxicity.toxicity_scores(frame(spark, docs), lexicon), "predicted")
    assert got == {i: int(i >= 100) for i in range(140)} | {900: 0, 901: 1}


def test_labels_of_held_out_documents_are_not_used(spark, tmp_path):
    # texts and labels made up for the test
    texts = _sentences("ka to mi ren sol", 300, 1)
    docs = dict(enumerate(f"{t} zorgblat" if i % 3 == 0 else t for i, t in enumerate(texts)))
    frame(spark, docs).write.parquet(f"{tmp_path}/documents.parquet")
    scores = []
    for flipped in (False, True):
        labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in docs], "doc_id long, toxic int")
        if flipped:
            labels = labels.withColumn("toxic", F.when(toxicity.held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic")))
        labels.write.mode("overwrite").parquet(f"{tmp_path}/labels.parquet")
        scores.append(by_id(jobs.document_toxicity(spark, str(tmp_path)), "held_out", "score"))
    assert scores[0] == scores[1] and any(held for held, _ in scores[0].values())


def test_tables_without_documents(spark):
    docs = frame(spark, {1: "a"}).limit(0)
    items = spark.createDataFrame([(1, "some item text here")], "item_id long, text string")
    lexicon = toxicity.learn_lexicon(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    for result in (decontamination.benchmark_matches(docs, items), language_id.languages(docs, None), token_counts.token_counts(docs, VOCABULARY),
                   piece_encoding.encoded(docs, MODEL), toxicity.toxicity_scores(docs, lexicon)):
        assert result.collect() == []
