"""DataFrame transformations that scale to any number of companies, years and topics.

Dollar sums remain exact decimals. Data can be heavily skewed by company, UUID or agency, so rows
are aggregated before they are joined or ranked. The alias and sector tables grow with the data, so
Spark broadcasts them only while they are small enough, and otherwise shuffles and splits the hot
keys; see `joins`.
"""
