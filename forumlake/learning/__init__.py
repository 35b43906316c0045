"""Models trained on the archive: classification, recommendation, clustering and topic modelling."""
