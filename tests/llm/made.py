"""Small random texts for the tests; everything in them is made up."""

import random

ODD_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t",
    "a",
    "I'll say: it's 12,000  words!\r\n\r\n  yes ",
    "Ünïcödé ñ 漢字かな 🙂🙂   end",
    "a\0b \0",
    "<|endoftext|>",
    "one<|endoftext|> two  <|endoftext|>three",
    "x" * 3000,
    " " * 700 + "tail",
    "word " * 2000,
]
_PIECES = ["a", "the ", " the", "Word", "  ", "\n", "12", "345 ", "'s", "'ll", "é", "漢字", "!", "...", "🙂", "\t", " ", "<|endoftext|>", "_x_", "zzzz"]


def texts(count: int, pieces: int, seed: int = 0) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices(_PIECES, k=draw.randrange(pieces))) for _ in range(count)]


def frame(spark, rows, schema="doc_id long, text string, _maybe string, n int"):
    """Documents with two further columns whose names the operators also use inside."""
    return spark.createDataFrame([(i, t, "kept", 7) for i, t in rows], schema).repartition(3)
