from collections import Counter

from kestrel.llm import ngrams


def test_often_used_grams_are_counted_alike_in_short_and_long_texts(monkeypatch):
    text = "Ab ab, ab! cde 12 cde ä ß " * 3 + "xy"
    plain = " ".join("".join(c if c.isalpha() else " " for c in f" {text.lower()} ").split())
    letters = f" {plain} "
    grams = Counter(letters[i : i + n] for n in (2, 3) for i in range(len(letters) - n + 1))
    short = ngrams.counted_grams(text, 2, 3, 18, 6)
    assert len(short) == len(grams) + sum(n >= 6 for n in grams.values())
    assert set(short[: len(grams)]) == set(ngrams.letter_grams(text, 2, 3, 18))
    monkeypatch.setattr(ngrams, "_CHUNK", len(text))
    assert short.tolist() == ngrams.counted_grams(text, 2, 3, 18, 6).tolist()
    assert len(ngrams.counted_grams(None, 2, 3, 18, 6)) == len(ngrams.counted_grams("12 !", 2, 3, 18, 6)) == 0
