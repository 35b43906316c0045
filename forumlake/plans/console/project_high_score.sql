SELECT text, score FROM {{filter_high_score}}
