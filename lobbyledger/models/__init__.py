"""Models for peer search, clustering, label imputation, topic modeling and forecasting on filings.

Training and scoring are distributed. Only the models are ever held on a single machine, and their
size depends on the vocabulary rather than the number of filings.
"""
