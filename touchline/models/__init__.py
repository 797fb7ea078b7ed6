"""Random forest models, trained on a whole table or per group."""
