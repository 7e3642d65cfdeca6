"""Small document tables for the corpus tests; all their texts are made up."""

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, **more):
    """A document table with ids from 0; ``more`` adds constant columns of clashing names."""
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, DOCS)
    for name, value in more.items():
        from pyspark.sql import functions as F
        df = df.withColumn(name, F.lit(value))
    return df
