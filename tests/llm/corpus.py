"""Small corpora for the text operator tests. All texts are synthetic."""

import random
import re

import pyarrow as pa

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

# Stop words and syllables used to generate prose in three synthetic languages.
LANGUAGES = {
    "en": ("the of and to a in is that".split(), "th er on ing tion an wh ly".split()),
    "de": (
        "der die und von zu das mit ist".split(),
        "sch ung keit ü ver ge tz ä".split(),
    ),
    "ru": ("и в не на что с по как".split(), "ст но ва ени про ко ль ть".split()),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "x",
    "X",
    "two words",
    "12 34 !!",
    "é É 😀\x00z",
]

# Column names that collide with those the operators use internally.
CONFLICTING_COLUMNS = """block bucket key keys count salt row hits size origin draw epochs root node leader
    score spans verdict digest payload part turns items prediction""".split()


def generate_prose(rng, n_words, lang="en"):
    stop_words, syllables = LANGUAGES[lang]

    def generate_word():
        if rng.random() < 0.3:
            return rng.choice(stop_words)
        return "".join(rng.choices(syllables, k=rng.randint(2, 5)))

    return " ".join(generate_word() for _ in range(n_words))


def make_near_duplicate(rng, text, n_edits):
    """Return a copy of ``text`` with some words replaced, dropped or repeated."""
    words = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[generate_prose(rng, 1)], [], [words[index]] * 2]
        )
    return " ".join(words)


def generate_mixed_texts(seed=0):
    """Generate prose with (near) duplicates, shared passages, repeats, long text and edge cases."""
    rng = random.Random(seed)
    texts = [
        generate_prose(rng, rng.randint(1, 200), rng.choice(list(LANGUAGES)))
        for _ in range(60)
    ]
    passage = generate_prose(rng, 60)
    texts += [
        make_near_duplicate(rng, rng.choice(texts[:12]), rng.randint(0, 3))
        for _ in range(40)
    ]
    texts += [
        f"{generate_prose(rng, rng.randint(0, 40))}\n{passage}\n{generate_prose(rng, 9)}"
        for _ in range(15)
    ]
    texts += [
        "again " * 90,
        "A LINE\n\nA LINE\n \n \nA LINE ",
        "z" * 5_000,
        generate_prose(rng, 30_000),
    ]
    return texts + EDGE_CASE_TEXTS * 2


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def table(spark, schema, rows):
    """Create a DataFrame of up to three partitions, with all ``CONFLICTING_COLUMNS`` added."""
    arrow_types = {"bigint": pa.int64(), "string": pa.string()}
    fields = [field.split() for field in schema.split(",")]
    columns = {
        name: pa.array([row[index] for row in rows], arrow_types[type_name])
        for index, (name, type_name) in enumerate(fields)
    }
    extra_columns = dict.fromkeys(
        CONFLICTING_COLUMNS, pa.array(["extra"] * len(rows), pa.string())
    )
    return spark.createDataFrame(pa.table(columns | extra_columns)).coalesce(3)


def documents(spark, texts):
    """Create a documents DataFrame with sequential IDs starting at zero."""
    return table(spark, "doc_id bigint, text string", list(enumerate(texts)))


def collect_sorted_by_id(df):
    """Collect the rows of ``df`` sorted by the first column, nulls last."""
    return sorted(df.collect(), key=lambda row: (row[0] is None, row[0]))
