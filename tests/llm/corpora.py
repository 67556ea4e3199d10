"""Small test corpora covering edge cases. All texts, including any PII they contain, are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.llm.brute_force import Texts

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"

_SYLLABLES = {
    "en": "th er on an re he in ed nd ha wh ing ly".split(),
    "de": "ein ch sch ung ge be ver ü tz keit pf ß".split(),
    "fr": "eau ou è ê ç ment oi aux elle ier é".split(),
    "es": "ción ñ ado ll rr ó í os as ja ez".split(),
}


def random_words(count: int, seed: int, lang: str = "en") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def random_text(count: int, seed: int, lang: str = "en") -> str:
    return " ".join(random_words(count, seed, lang))


def mutate_text(text: str, num_edits: int, seed: int) -> str:
    words, rng = text.split(" "), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.random()}"
    return " ".join(words)


_PASSAGE = random_words(60, 1)
_ARTICLE = random_text(300, 2, "fr")

BENCHMARK = [
    (10, " ".join(_PASSAGE[5:30])),
    (9, " ".join(_PASSAGE[20:45]).upper()),
    (9, " ".join(_PASSAGE[20:45]).upper()),
    (9, "a second text of one item"),
    (2, "Short, item!"),
    (None, "no id here"),
    (3, "la " * 40),
    (4, None),
    (5, " ?! "),
]

EDGE_CASE_TEXTS: Texts = {
    -(2**63): _ARTICLE,
    -7: None,
    -1: "",
    0: " \t\n\v\f\r ",
    1: "one",
    2: "ONE",
    3: "one",
    4: "12345 ?!",
    5: "la " * 3000,
    6: "la " * 35 + "end",
    7: "a" * 5000,
    8: "a" * 50,
    9: "a" * 49,
    10: "点検の記録。" * 30 + " \N{GRINNING FACE} nul\0here no break\x85",
    11: "点検の記録。" * 9 + "\0" * 60,
    12: "\0" * 70
    + " a  <|endoftext|> b\n\n c's we'll ,.\r\n\r\nx short item no ID here",
    13: "write to ann.lee@mail.example.org or +1 (202) 555-0143, from 192.0.2.7, card 4111 1111 1111 1111.",
    14: random_text(30_000, 3) + " " + " ".join(_PASSAGE),
    15: "\n\t ".join(_PASSAGE[:35]),
    16: " ".join(_PASSAGE[:34]),
    17: " ".join(random_words(40, 4) + ["between"] + random_words(40, 4)),
    **{
        20
        + shift: " ".join(
            random_words(shift, shift + 50) + _PASSAGE[: 33 + shift] + ["fin"]
        )
        for shift in range(23)
    },
    **{
        50 + num_edits: mutate_text(_ARTICLE, num_edits, num_edits)
        for num_edits in range(1, 30, 2)
    },
    **{
        100 + i: random_text(80, i + 100, lang)
        for i, lang in enumerate(list(_SYLLABLES) * 5)
    },
    2**63 - 1: _ARTICLE,
}


def make_documents_df(spark, texts: Texts):
    return spark.createDataFrame(list(texts.items()), "doc_id long, text string")


def write_corpus(corpus_dir: Path, texts: Texts, benchmark: list[tuple]) -> str:
    """Write the documents and benchmark as Parquet. IDs 100-999 are labelled with the language of their syllables."""
    langs = [
        list(_SYLLABLES)[doc_id % 4] if 100 <= doc_id < 1000 else None
        for doc_id in texts
    ]
    documents = {
        "doc_id": pa.array(list(texts), pa.int64()),
        "text": pa.array(list(texts.values()), pa.string()),
        "lang": pa.array(langs, pa.string()),
        "source": pa.nulls(len(texts), pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts.values()], pa.int64()
        ),
    }
    pq.write_table(pa.table(documents), corpus_dir / "documents.parquet")
    items = pa.array(benchmark, pa.struct({"item_id": pa.int64(), "text": pa.string()}))
    pq.write_table(pa.Table.from_struct_array(items), corpus_dir / "benchmark.parquet")
    return str(corpus_dir)


def read_document_column(corpus_dir: str, column: str = "text") -> dict:
    documents = pq.read_table(f"{corpus_dir}/documents.parquet")
    return dict(zip(documents["doc_id"].to_pylist(), documents[column].to_pylist()))


def read_benchmark_items(corpus_dir: str) -> list[tuple]:
    return [
        (item["item_id"], item["text"])
        for item in pq.read_table(f"{corpus_dir}/benchmark.parquet").to_pylist()
    ]
