FROM ${silver_gold_rebuild}
