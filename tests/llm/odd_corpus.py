"""A small corpus of edge cases: nulls, empty and very long texts, ties and duplicates.

All rows are synthetic, including the chat turns and the PII.
"""

from __future__ import annotations

import math
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.comparing import create_df

# Column names that the operators use internally.
CLASHING_NAMES = (
    "id doc row owner key words found digest identity fingerprint positions templates others copies number tree host "
    "cohort block shard speaker perspective language draw stays n rank score"
).split()


def create_documents_df(spark: SparkSession, *texts: str | None) -> DataFrame:
    """Create a DataFrame of the texts with sequential document IDs starting at 0."""
    return create_df(spark, "doc_id long, text string", *enumerate(texts))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add each ``CLASHING_NAMES`` column missing from ``df``, filled with the literal ``extra``."""
    return df.withColumns(
        {name: lit("extra") for name in CLASHING_NAMES if name not in df.columns}
    )


def generate_text(rng: Random, n_words: int, alphabet: str = "aeioukmnprst") -> str:
    """Generate ``n_words`` random words from the given alphabet."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 6))) for _ in range(n_words)
    )


def tables() -> dict[str, list[dict]]:
    """Return the rows of every table that the queries read, keyed by table name."""
    rng = Random(5)
    passage = generate_text(rng, 70)
    item = generate_text(rng, 14)
    article = generate_text(rng, 400)
    texts = [
        *(
            None,
            None,
            "",
            " \t\n",
            "7 - 8",
            "x",
            "X",
            "\N{GRINNING FACE}é\x00ｚ\N{NO-BREAK SPACE}\x1f\x85'll  \r\n",
        ),
        *(
            article,
            article,
            article.upper(),
            article.replace(" ", "\n"),
            f"{article} more",
            f"one {article}",
        ),
        *(
            f"{generate_text(rng, prefix_len)} {passage} {generate_text(rng, 9)}"
            for prefix_len in (0, 1, 17, 40)
        ),
        *(
            f"Éé \N{GRINNING FACE} {item.title().replace(' ', ', ')}!",
            " ".join(item.split()[:9]),
            "So, Short-Item?",
        ),
        "\N{GRINNING FACE} ada@mail.example, 10.0.0.256 10.0.0.007 +1 (202) 555-0143, 4111 1111 1111 1111; 4111",
        f"Released under the MIT License. {generate_text(rng, 30)} All rights reserved",
        *(
            "ha " * 300,
            "ha " * 49,
            "ha " * 51,
            generate_text(rng, 25_000) + f" {passage} {item} bo@mail.example",
        ),
        *(generate_text(rng, 60) for _ in range(40)),
    ]
    vectors = [
        [rng.choice([-0.5, 0.0, 0.001, 0.25]) for _ in range(4)] for _ in range(160)
    ]
    vectors[1:7] = [None, [], [1.0], [math.nan] * 4, [None, 1.0], [math.inf, 1.0]]
    vectors[100], vectors[150] = None, [0.0] * 4
    page = "<nav><a href=/>Home</a></nav><article><h1>{}</h1><p>A &amp;\n B<p><b>{}<br></article><footer>Ours</footer>"
    pages = [
        None,
        "",
        "<nav>menu</nav>",
        *(page.format(n, generate_text(rng, 9**n)) for n in range(6)),
        page,
        page,
        page,
    ]
    turns = [
        (1, 0, "system", "Be brief."),
        (1, 1, "ada", "Hi \N{GRINNING FACE}"),
        (1, 2, "bo", None),
        (1, 2, "cy", ""),
    ]
    turns += [
        (1, None, None, "late"),
        (2, 0, "system", "alone"),
        (3, -1, "ada", "long " * 30_000),
        *turns[:2],
    ]
    return {
        "documents": [
            {"doc_id": 3 * i - 20, "text": text, "lang": rng.choice(["xa", "xa", None])}
            for i, text in enumerate(texts)
        ],
        "benchmark": [
            {"item_id": item_id, "text": text}
            for item_id, text in [
                (10, item),
                (9, item),
                (9, item),
                (None, "short item"),
                (2, None),
                (3, "?!"),
            ]
        ],
        "embeddings": [
            {"vec_id": vec_id, "embedding": vector}
            for vec_id, vector in enumerate(vectors)
        ],
        "pages": [
            {
                "page_id": page_id,
                "url": [None, "https://a.example/x", "A.example:80"][page_id % 3],
                "html": html,
            }
            for page_id, html in enumerate(pages)
        ],
        "conversations": [
            dict(zip(("conv_id", "turn", "role", "text"), turn, strict=True))
            for turn in turns
        ],
    }
