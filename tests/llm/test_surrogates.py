import random
import re

from pyspark.sql import functions as F

from playlog.llm.surrogates import ANY, replace_personal_data
from tests.llm.made import ODD_TEXTS, frame

# Invented people, addresses and credentials.
MADE = [
    "write to ann.lee7@mail.example.org or call +1 (212) 555-0187.",
    "WRITE TO ANN.LEE7@MAIL.EXAMPLE.ORG!! or call +1 212 555 0187",
    "Mrs Ida Stone met Mr. Karl Stone; Frau Stone left",
    "Госпожа Иванова wrote from 10.20.30.40, card 4000123412341234 4000123412341235",
    'token = "0f3a9b7c5d1e2f4a6b8c0d1e2f3a4b5c6d7e8f90" and TOKEN "0F3A9B7C5D1E2F4A6B8C0D1E2F3A4B5C6D7E8F90"',
    "nothing here: version 3.0.1 of 2024, 12,000 words, price 15.50",
]


def test_surrogates_keep_kind_form_and_identity(spark):
    many = [f"user{k}@site{k % 9}.example.net from 10.0.{k // 250}.{k % 250}" for k in range(600)]
    rows = [*enumerate(ODD_TEXTS + MADE + many + [MADE[0]] * 50), (1, MADE[1]), (None, MADE[0])]
    found = replace_personal_data(frame(spark, rows), "a key").collect()
    assert len(found) == len(rows)
    new = {r["doc_id"]: r for r in found}
    base = len(ODD_TEXTS)
    for i, text in rows[:base]:
        assert [r["text"] for r in found if r["doc_id"] == i and r["n_replaced"] == 0] == [text]
    assert new[base + 5]["text"] == MADE[5]

    mail = re.search(r"write to (\S+@\S+\.org) or call \+(\d) \((\d{3})\) (\d{3})-(\d{4})\.", new[base]["text"])
    assert mail and mail[1] != "ann.lee7@mail.example.org" and new[base]["kinds"] == ["email", "number"]
    again = re.search(r"WRITE TO (\S+)!! or call \+(\d) (\d{3}) (\d{3}) (\d{4})$", new[base + 1]["text"])
    assert again.groups() == (mail[1].upper(), *mail.groups()[1:])
    assert {r["text"] for r in found if r["doc_id"] is None or r["doc_id"] >= base + 6 + len(many)} == {new[base]["text"]}

    people = re.fullmatch(r"Mrs (\w+) (\w+) met Mr\. (\w+) (\w+); Frau (\w+) left", new[base + 2]["text"])
    assert people[2] == people[4] == people[5] != "Stone" and people[1] != "Ida" and people[3] != "Karl"
    other = re.fullmatch(r"Госпожа ([А-Я][а-я]+) wrote from ([\d.]+), card (\d{16}) (\d{16})", new[base + 3]["text"])
    assert other and other[3] != other[4] and all(0 < int(x) < 255 for x in other[2].split("."))
    tokens = re.findall(r'"(\w+)"', new[base + 4]["text"])
    assert tokens[1] == tokens[0].upper() and re.fullmatch("[0-9a-f]{40}", tokens[0]) and tokens[0] not in MADE[4]

    made = [new[base + 6 + k]["text"].split(" from ") for k in range(len(many))]
    assert len({m for m, _ in made}) == len({a for _, a in made}) == len(many)
    assert not {m for m, _ in made} & {t.split(" from ")[0] for t in many}


def test_another_key_gives_other_surrogates(spark):
    docs = frame(spark, [(0, MADE[0])])
    assert replace_personal_data(docs, "a").first()["text"] != replace_personal_data(docs, "b").first()["text"]
    assert replace_personal_data(frame(spark, []), "a").count() == 0


def test_the_cheap_test_passes_every_match(spark):
    from playlog.llm.surrogates import HINT

    docs = frame(spark, [*enumerate(MADE)]).select("text", F.regexp_extract_all("text", F.lit(ANY), F.lit(0)).alias("found"))
    assert docs.select(F.explode("found").alias("m")).where(~F.col("m").rlike(HINT)).count() == 0


def test_short_addresses_all_find_their_own_surrogate(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    short = [f"{a}@{b}.com" for a in letters for b in letters]  # every address of this form
    found = replace_personal_data(frame(spark, [*enumerate(short)]), "a key").collect()
    made = {r["text"] for r in found}
    assert len(made) == len(short) and not made & set(short)
    assert all(re.fullmatch(r"[a-z]+@[a-z]\.com", m) for m in made)


def test_a_known_name_is_replaced_throughout_its_document(spark):
    # Invented people.
    texts = [
        "Mrs Ida Stone arrived. Later Ida Stone left, and Stone's dog slept by a stone. Idaho",
        "Prof. Dr. Karl O'Brien and Frau Dr. Weber; O'Brien waved, Weber-Haus, Dr. Karl too",
        "Ida Stone alone",
        "Prof. Dr\nand Dr",
    ]
    new = {r["doc_id"]: r for r in replace_personal_data(frame(spark, [*enumerate(texts)]), "a key").collect()}
    first = re.fullmatch(r"Mrs (\w+) (\w+) arrived\. Later (\w+) (\w+) left, and (\w+)'s dog slept by a stone\. Idaho", new[0]["text"])
    assert first[1] == first[3] != "Ida" and first[2] == first[4] == first[5] != "Stone"
    assert new[0]["kinds"] == ["person"] * 4
    second = re.fullmatch(r"Prof\. Dr\. (\w+) (\w+) and Frau Dr\. (\w+); (\w+) waved, (\w+)-Haus, Dr\. (\w+) too", new[1]["text"])
    assert second[1] == second[6] != "Karl" and second[2] == second[4] != "O'Brien" and second[3] == second[5] != "Weber"
    assert [new[2]["text"], new[3]["text"]] == texts[2:]


def test_each_entity_has_one_surrogate_of_its_own(spark):
    """Against a search of the texts in plain Python: one surrogate per entity, one entity per surrogate."""
    draw = random.Random(7)
    people = [f"{a}{b}" for a in ("Bar", "Cor", "Dun", "Fal") for b in ("ton", "by", "field", "well")]
    makers = [  # invented data of each kind
        lambda: f"{draw.choice('abc')}{draw.choice('xyz')}@{draw.choice(['q', 'r'])}.org",
        lambda: f"10.0.{draw.randrange(6)}.{draw.randrange(6)}",
        lambda: f"0{draw.randrange(200, 260)}-{draw.randrange(5)}55-0{draw.randrange(100, 103)}",
        lambda: f"Herr {draw.choice(people)}",
    ]
    plain = re.compile(r"\S+@\S+|Herr \w+|[\d.:-]{8,}")
    texts = ["; ".join(draw.choice(makers)() for _ in range(draw.randrange(1, 9))) + ";" for _ in range(300)]
    new = {r["doc_id"]: r for r in replace_personal_data(frame(spark, [*enumerate(texts)]), "a key").collect()}
    pairs = set()
    for i, text in enumerate(texts):
        old, made = plain.findall(text.replace(";", " ")), plain.findall(new[i]["text"].replace(";", " "))
        assert len(old) == len(made) == new[i]["n_replaced"]
        pairs |= set(zip(old, made))
    assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})
    assert not {a for a, _ in pairs} & {b for _, b in pairs}
