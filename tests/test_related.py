"""Tests that compare similar-document search with exact all-pairs cosine similarity."""

import numpy as np
import pandas as pd
from sparkmine.operators.text.features import tfidf_vectors, explode_vector_entries
from sparkmine.operators.text.words import split_documents
from sparkmine.plans import text
from tests.support import data_dir


def assert_close_to_exact_neighbors(actual: pd.DataFrame, documents_df, n: int) -> None:
    entries = (
        explode_vector_entries(tfidf_vectors(documents_df), "doc_id")
        .where("value > 0")
        .toPandas()
    )
    entries["value"] /= np.sqrt(
        (entries["value"] ** 2).groupby(entries.doc_id).transform("sum")
    )
    doc_ids, doc_indices = np.unique(entries.doc_id, return_inverse=True)
    cosines = np.zeros((len(doc_ids), len(doc_ids)))
    values = entries["value"].to_numpy()
    for entry_indices in entries.groupby("bucket").indices.values():
        cosines[
            np.ix_(doc_indices[entry_indices], doc_indices[entry_indices])
        ] += np.outer(values[entry_indices], values[entry_indices])
    np.fill_diagonal(cosines, 0)
    top_cosines = np.sort(cosines, axis=1)[:, -n:]

    query_indices = doc_ids.searchsorted(actual.doc_id)
    neighbor_indices = doc_ids.searchsorted(actual.similar_id)
    np.testing.assert_allclose(
        actual.cosine, cosines[query_indices, neighbor_indices], atol=1e-12
    )
    assert (
        np.bincount(query_indices, minlength=len(doc_ids)).tolist()
        == (top_cosines > 0).sum(axis=1).tolist()
    )
    assert (actual.cosine > 0).all() and not actual.duplicated(
        ["doc_id", "similar_id"]
    ).any()
    assert actual.cosine.sum() >= 0.93 * top_cosines.sum()
    sorted_neighbors = actual.assign(falling=-actual.cosine.round(9)).sort_values(
        ["doc_id", "falling", "similar_id"]
    )
    assert (
        sorted_neighbors.rank_no == sorted_neighbors.groupby("doc_id").cumcount() + 1
    ).all()


def test_similar_documents_are_close_to_exact_neighbors_on_generated_reviews(spark):
    input_dir = data_dir("sf0.01")
    assert_close_to_exact_neighbors(
        text.similar_documents(spark, input_dir).toPandas(),
        text.read_review_documents(spark, input_dir),
        10,
    )
