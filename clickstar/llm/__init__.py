"""Operations on text corpora for training data: exact and near deduplication,
language and quality scoring, license scans, source mixing and packing.

Every operator takes a DataFrame of documents, names the columns it reads and
ignores all others. Intermediate results are written once to the cluster's
shared folder and reread, so a lost executor costs only its own tasks.
"""
