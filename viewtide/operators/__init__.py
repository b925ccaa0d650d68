"""DataFrame transformations that neither read sources nor write outputs.

Some trigger Spark jobs when called, to size a table before choosing a join strategy or to checkpoint a reused one.
"""
