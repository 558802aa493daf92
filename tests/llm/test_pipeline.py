"""Stages of the corpus pipeline on rows with repeated and missing ids."""

import random

from pyspark.sql import functions as F
from gridcast.llm.language import LETTER, identify_language

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], SCHEMA).repartition(4)


def test_texts_of_numerals_have_no_language(spark):
    docs = documents(spark, [(1, "½ ² Ⅷ"), (2, "")]).withColumns({"found": F.lit(1), "docs": F.lit(2)})
    found = identify_language(docs, None).collect()
    assert {r.lang_pred for r in found} == {"und"} and found[0].found == 1
    assert not LETTER.search("½ ² Ⅷ") and LETTER.search("é")
