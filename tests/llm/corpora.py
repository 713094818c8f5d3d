"""Small made-up corpora for the operator tests."""

import random

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon".split()


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randint(0, 99)) for _ in range(words))


def odd_documents(spark):
    """Null and repeated ids, null, empty, blank and long texts, repeated rows, and columns named like results."""
    long = prose(1, 3000)
    rows = [(1, long), (2, long), (2, long), (3, None), (4, ""), (5, " \n\t"), (None, prose(2, 80)), (None, None), (None, prose(3, 80)), (6, "a"),
            (7, "É́ ß Σ 𝟘\x00"), (7, prose(2, 80)), (8, "\n".join([prose(4, 20), prose(5, 20), prose(6, 20)] * 2))]
    df = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], COLUMNS)
    return df.selectExpr("*", "'x' as kept", "1 as bits", "2 as hash", "3 as ids", "4 as rank", "5 as doc", "6 as others", "7 as found", "8 as held_out")


def no_documents(spark):
    return odd_documents(spark).limit(0)


def folder_of(spark, path, docs, marks=()):
    """A tables folder with the given documents and labels."""
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(list(marks), "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path
