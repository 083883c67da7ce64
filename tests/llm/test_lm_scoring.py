from math import log10
from random import Random

import pytest
from pyspark.sql import functions as F
from tillhouse.llm import queries
from tillhouse.llm.lm_scoring import score_texts


def test_context_improves_score_over_baseline_on_held_out_text(spark, large_extract):
    held_out = queries.language_model_scores(spark, large_extract).filter("held_out")
    score, base_score = held_out.agg(F.sum("score"), F.sum("base_score")).first()
    assert score > base_score
