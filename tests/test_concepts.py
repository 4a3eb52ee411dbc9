"""Tests for latent semantic analysis (LSA) against closed-form results and a dense SVD."""

import math
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pytest

from chatlens.models import spectrum as spectra
from chatlens.models.clusters import cluster_vectors
from chatlens.models.concepts import SOLVERS, ConceptModel
from chatlens.models.linalg import to_lists
from chatlens.models.neighbours import CellSearch
from chatlens.models.spectrum import spectrum
from chatlens.queries import concepts
from tests import brute_force
from tests.support import (
    assert_same_rows,
    group_rows,
    rows_of,
    list_stored_files,
    table,
)

TERMS_SCHEMA = "id string, terms array<string>"
EXPECTED_SINGULAR_VALUES = math.log(2) * np.array(
    [2 + 2**0.5, (3 + 5**0.5) / 2, 2 - 2**0.5, (3 - 5**0.5) / 2]
)

get_dense_model = cache(brute_force.DenseConceptModel)


def make_corpus_df(spark, *texts):
    columns = {
        "id": [f"d{i}" for i in range(len(texts))],
        "terms": [x.split() for x in texts],
    }
    return spark.createDataFrame(pa.table(columns), TERMS_SCHEMA)


def make_vectors_df(spark, vectors):
    columns = {"key": range(len(vectors)), "vector": to_lists(vectors)}
    return spark.createDataFrame(pa.table(columns))


@pytest.fixture(scope="module")
def small_corpus(spark):
    return make_corpus_df(
        spark,
        "policy claim claim claim",
        "policy claim premium",
        "password login login",
        "password login reset",
        "",
    )


@pytest.fixture
def notes(data_dir):
    return get_dense_model(data_dir, "adhoc")


def generate_random_texts(n_texts, n_words, length):
    word_ids = np.random.default_rng(5).zipf(1.2, size=(n_texts, length)) % n_words
    return [" ".join(f"w{word}" for word in words) for words in word_ids]


def test_distributed_solver_matches_gram_solver(spark):
    corpus_df = make_corpus_df(spark, *generate_random_texts(300, 300, 30)).coalesce(1)
    gram_model, iterative_model = (
        ConceptModel.fit(corpus_df, rank=3, solver=name) for name in SOLVERS
    )
    assert len(iterative_model.vocabulary) > 250
    assert iterative_model.sigmas == pytest.approx(gram_model.sigmas)
    assert iterative_model.weights == pytest.approx(gram_model.weights, abs=1e-6)
    with pytest.raises(ValueError, match="iterative"):
        ConceptModel.fit(corpus_df, vocabulary_size=5_001)


@pytest.mark.parametrize("solver", SOLVERS)
def test_solvers_match_closed_form(spark, small_corpus, solver):
    model = ConceptModel.fit(small_corpus, solver=solver)
    assert model.vocabulary.terms == ["claim", "login", "password", "policy"]
    assert model.sigmas == pytest.approx(EXPECTED_SINGULAR_VALUES)
    expected = [
        (0, 1, "claim", 0.923880),
        (0, 2, "policy", 0.382683),
        (1, 1, "login", 0.850651),
        (1, 2, "password", 0.525731),
    ]
    assert_same_rows(model.top_terms(spark, 2, 2), expected, tolerance=1e-6)


@pytest.mark.parametrize("texts", [(), ("once", ""), ("always", "always")])
def test_zero_weight_corpus_has_no_concepts(spark, tmp_path, texts):
    corpus_df = make_corpus_df(spark, *texts)
    ConceptModel.fit(corpus_df).save(spark, str(tmp_path))
    model = ConceptModel.load(spark, str(tmp_path))
    reports = (
        model.top_terms(spark),
        model.top_terms_chunked(spark),
        model.related_terms(spark),
    )
    assert all(df.isEmpty() for df in (*reports, model.coordinates(corpus_df)))
    expected = [
        (f"d{i}", int(x == "always"), None, None, None) for i, x in enumerate(texts)
    ]
    assert_same_rows(model.score(corpus_df), expected)


def test_rejects_model_too_large_to_broadcast(small_corpus):
    with pytest.raises(ValueError):
        ConceptModel.fit(small_corpus, vocabulary_size=400_000, rank=1000)


def test_lsa_factors(spark, data_dir, notes):
    expected = [
        (concept, notes.sigmas[concept], term_id, notes.terms[term_id], weight)
        for (term_id, concept), weight in np.ndenumerate(notes.weights)
    ]
    assert_same_rows(concepts.lsa_factors(spark, data_dir), expected, 1e-7)


def test_chunked_report(spark, data_dir, notes):
    weights = notes.weights.T.ravel()[:100]
    labels = notes.terms + [None] * 10
    expected = [
        (offset // 10, rank, labels[i], weights[offset + i])
        for offset in range(0, len(weights), 10)
        for rank, i in enumerate(
            brute_force.top_n_indices(weights[offset : offset + 10], 10, 6), 1
        )
    ]
    assert_same_rows(
        concepts.concept_top_terms_chunked(spark, data_dir), expected, 1e-7
    )


def test_related_terms(spark, data_dir, notes):
    order = sorted(range(len(notes.terms)), key=notes.terms.__getitem__)
    valid_idx, unit_vectors = brute_force.directions(
        (notes.weights * notes.sigmas)[order]
    )
    terms = [notes.terms[order[i]] for i in valid_idx]
    expected = []
    for term_idx, cosines in enumerate(unit_vectors @ unit_vectors.T):
        nearest = [
            i for i in brute_force.top_n_indices(cosines, 11, 6) if i != term_idx
        ][:10]
        expected += [
            (terms[term_idx], rank, terms[i], cosines[i])
            for rank, i in enumerate(nearest, 1)
        ]
    assert_same_rows(concepts.related_terms(spark, data_dir), expected, 1e-7)


def test_document_coordinates(spark, data_dir, notes):
    expected = [
        (*notes.documents[i][:2], concept, coordinate)
        for (i, concept), coordinate in np.ndenumerate(notes.vectors / notes.sigmas)
    ]
    assert_same_rows(concepts.document_concepts(spark, data_dir), expected, 1e-7)


def test_top_documents(spark, data_dir, notes):
    expected = [
        (concept, rank, *notes.documents[i][:2], coordinates[i])
        for concept, coordinates in enumerate((notes.vectors / notes.sigmas).T[:10])
        for rank, i in enumerate(brute_force.top_n_indices(coordinates, 10, 9), 1)
    ]
    assert_same_rows(concepts.concept_top_documents(spark, data_dir), expected, 1e-7)


def test_concept_search(spark, data_dir, notes):
    valid_idx, unit_vectors = brute_force.directions(notes.vectors)
    phrase_indices, query_vectors = brute_force.directions(
        notes.project(concepts.SEARCH_PHRASES)
    )
    expected = [
        (
            concepts.SEARCH_PHRASES[phrase_idx],
            rank,
            *notes.documents[valid_idx[i]][:2],
            cosines[i],
        )
        for phrase_idx, cosines in zip(phrase_indices, query_vectors @ unit_vectors.T)
        for rank, i in enumerate(brute_force.top_n_indices(cosines, 10, 6), 1)
    ]
    assert_same_rows(concepts.concept_search(spark, data_dir), expected, 1e-7)


def test_fold_in_chats(spark, data_dir):
    model = get_dense_model(data_dir, "transcripts")
    expected = []
    chats = [row for row in table(data_dir, "transcripts") if row.id and row.chat]
    for row, counts in zip(chats, model.counts([row.chat for row in chats])):
        tfidf = counts * model.idf
        scores = (None, None, None)
        if tfidf.any():
            vector = tfidf @ model.weights
            (top_concept,) = brute_force.top_n_indices(np.abs(vector), 1, 6)
            scores = (
                top_concept,
                vector[top_concept],
                (vector @ vector) / (tfidf @ tfidf),
            )
        expected.append((row.id, row.batch_no, int(counts.sum()), *scores))
    assert_same_rows(concepts.fold_in_chats(spark, data_dir), expected, 1e-7)


def assert_close_neighbours(actual, keys, unit_vectors, n):
    """Assert that at least 90% of neighbours are within 0.05 of the best cosine for their rank.

    ``actual`` holds (key, rank, neighbour, cosine) rows.
    """
    index_by_key = {key: i for i, key in enumerate(keys)}
    within_tolerance = []
    rows_by_key = group_rows(sorted(actual), lambda row: row[0])
    assert len(actual) == len(keys) * min(n, len(keys) - 1)
    for key, rows in rows_by_key.items():
        _, ranks, neighbours, cosines = zip(*rows)
        exact = unit_vectors @ unit_vectors[index_by_key[key]]
        assert ranks == tuple(range(1, len({*neighbours} - {key}) + 1))
        assert list(cosines) == sorted(cosines, reverse=True)
        assert cosines == pytest.approx(
            [exact[index_by_key[k]] for k in neighbours], abs=1e-5
        )
        best_cosines = np.sort(np.delete(exact, index_by_key[key]))[::-1]
        within_tolerance += [
            cosine >= best - 0.05 for cosine, best in zip(cosines, best_cosines)
        ]
    assert sum(within_tolerance) >= 0.9 * len(within_tolerance)


@pytest.fixture(params=[{}, {"cell_size": 2}, {"cell_size": 2, "levels": 2}], ids=str)
def cells(request, monkeypatch):
    """Use default cells, or cells small enough to force single- or multi-level pruning."""
    monkeypatch.setattr(concepts, "CellSearch", partial(CellSearch, **request.param))


def test_related_documents(spark, data_dir, notes, cells):
    valid_idx, unit_vectors = brute_force.directions(notes.vectors)
    actual = rows_of(concepts.related_documents(spark, data_dir))
    assert_close_neighbours(
        actual, [notes.documents[i][0] for i in valid_idx], unit_vectors, 5
    )


def test_neighbours_match_when_leaders_exceed_broadcast_limit(spark):
    _, unit_vectors = brute_force.directions(
        np.random.default_rng(8).normal(size=(900, 30))
    )
    vectors_df = make_vectors_df(spark, unit_vectors)
    searches = (
        CellSearch(cell_size=8, probes=4, max_leaders=n, tile_size=60)
        for n in (1000, 5)
    )
    assert_same_rows(
        *(search.other_neighbours(vectors_df, 3) for search in searches), 1e-5
    )


@pytest.mark.parametrize("levels", [1, 2])
def test_cell_search_handles_skewed_cells_and_duplicates(spark, levels):
    rng = np.random.default_rng(7)
    points = (
        rng.normal(size=(30, 12)).repeat(100, axis=0) + rng.normal(size=(3000, 12)) / 3
    )
    _, unit_vectors = brute_force.directions(
        np.vstack([points, np.tile(points[0], (1500, 1))])
    )
    search = CellSearch(cell_size=16, probes=6, levels=levels, tile_size=40)
    actual = search.other_neighbours(make_vectors_df(spark, unit_vectors), 3)
    actual = rows_of(actual.select("key", "rank", "neighbour", "cosine"))
    assert_close_neighbours(actual, range(len(unit_vectors)), unit_vectors, 3)


def test_faq_suggestions(spark, data_dir, cells):
    faq_model = get_dense_model(data_dir, "faqs")
    valid_idx, unit_vectors = brute_force.directions(faq_model.vectors)
    line_ids = [faq_model.documents[i][0] for i in valid_idx]
    questions = {
        row.msg_id: row.chat
        for row in table(data_dir, "chat_messages")
        if "?" in (row.chat or "") and row.agent_or_user is not None
        if row.agent_or_user.lower() != "agent"
    }
    actual = rows_of(concepts.suggest_faqs(spark, data_dir))
    within_tolerance = []
    assert sorted(row.msg_id for row in actual) == sorted(questions)
    for row in actual:
        _, query_vector = brute_force.directions(
            faq_model.project([questions[row.msg_id]])
        )
        cosines = (query_vector @ unit_vectors.T).ravel()
        assert (row.faq_line_id is None) == (row.cosine is None) == (not len(cosines))
        if len(cosines):
            assert row.cosine == pytest.approx(
                cosines[line_ids.index(row.faq_line_id)], abs=1e-5
            )
            within_tolerance.append(row.cosine >= cosines.max() - 0.05)
    assert sum(within_tolerance) >= 0.9 * len(within_tolerance)


def test_clusters_are_compact_and_converged(spark, training_dir):
    dense_model = get_dense_model(training_dir, "adhoc")
    valid_idx, unit_vectors = brute_force.directions(dense_model.vectors)
    actual = sorted(rows_of(concepts.cluster_documents(spark, training_dir)))
    assert [row[:2] for row in actual] == [
        dense_model.documents[i][:2] for i in valid_idx
    ]

    labels = np.array([row.cluster_id for row in actual])
    assert set(labels) == set(range(10))
    centroids = np.array(
        [unit_vectors[labels == label].mean(axis=0) for label in range(10)]
    )
    distances = ((unit_vectors[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(labels)), labels]
    assert [row.sq_distance for row in actual] == pytest.approx(
        assigned_distances, abs=1e-6
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        assigned_distances.sum()
        <= 0.9 * ((unit_vectors - unit_vectors.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize("n_distinct", [3, 11])
def test_no_empty_clusters_with_mostly_duplicate_vectors(spark, n_distinct):
    distinct = np.eye(11)[:n_distinct] / 2.0 ** np.arange(n_distinct)[:, None]
    points = distinct.repeat([200, 200, *[1] * (n_distinct - 2)], axis=0)
    actual = cluster_vectors(make_vectors_df(spark, points)).collect()
    assert {row.cluster_id for row in actual} == set(range(min(n_distinct, 10)))


def test_full_vocabulary_spectrum(spark, training_dir):
    annotator = brute_force.Annotator(training_dir)
    words = [
        annotator.chat_words(row.chat) for row in table(training_dir, "transcripts")
    ]
    terms, idf = brute_force.vocabulary(words, None, 2)
    matrix = brute_force.build_count_matrix(words, terms) * idf
    exact = np.sqrt(np.linalg.eigvalsh(matrix @ matrix.T)[::-1][:100])

    actual = sorted(rows_of(concepts.full_vocabulary_spectrum(spark, training_dir)))
    concept_ids, n_terms, sigmas, cumulative_energy = map(np.array, zip(*actual))
    assert list(concept_ids) == list(range(100)) and set(n_terms) == {len(terms)}
    assert sigmas[:10] == pytest.approx(exact[:10], rel=0.01)
    assert sigmas == pytest.approx(exact, rel=0.05)
    assert cumulative_energy == pytest.approx(np.cumsum(sigmas**2) / (matrix**2).sum())


def test_spectrum_stays_accurate_with_outlier_document(spark):
    word_ids = np.random.default_rng(5).integers(150, size=(200, 8))
    texts = [" ".join(f"w{word}" for word in words) for words in word_ids] + [
        "big",
        "big " * 300_000,
    ]
    words = [text.split() for text in texts]
    terms, idf = brute_force.vocabulary(words, None, 2)
    exact = np.linalg.svd(
        brute_force.build_count_matrix(words, terms) * idf, compute_uv=False
    )
    actual = spectrum(make_corpus_df(spark, *texts), n_values=30).collect()
    assert [row.sigma for row in actual] == pytest.approx(exact[:30], rel=0.04)


def test_per_term_fan_in_stays_bounded_with_many_blocks(spark, monkeypatch):
    def with_fan_in_check(sum_by):
        def checked_sum_by(groups, partial_sums):
            if np.bincount(groups).max() > 3 or partial_sums["block"].null_count:
                raise AssertionError("a group grows with the number of blocks")
            return sum_by(groups, partial_sums)

        return checked_sum_by

    monkeypatch.setattr(spectra, "_sum_by", with_fan_in_check(spectra._sum_by))
    texts = generate_random_texts(100, 12, 6)
    words = [text.split() for text in texts]
    terms, idf = brute_force.vocabulary(words, None, 2)
    exact = np.linalg.svd(
        brute_force.build_count_matrix(words, terms) * idf, compute_uv=False
    )
    spectrum_df = spectrum(
        make_corpus_df(spark, *texts), n_values=6, entries_per_block=40, fan_in=3
    )
    assert [row.sigma for row in spectrum_df.collect()] == pytest.approx(exact[:6])


def test_spectrum_of_low_rank_matrix_is_exact(spark, small_corpus):
    assert [row.sigma for row in spectrum(small_corpus).collect()] == pytest.approx(
        EXPECTED_SINGULAR_VALUES
    )
    assert spectrum(make_corpus_df(spark, "always", "always")).isEmpty()


def test_spectrum_disk_usage_stays_bounded_across_iterations(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(
        spectra, "scratch_folder", lambda *_: str(tmp_path), raising=False
    )
    existing_files = list_stored_files(spark)
    sizes = []
    estimate = spectra._estimate
    # Keep references to the tables so that garbage collection cannot free their files mid-test.
    table_refs = []

    def estimate_with_delayed_convergence(grams, width):
        table_refs.append(grams)
        sizes.append(
            sum(
                file.stat().st_size
                for file in list_stored_files(spark, tmp_path) - existing_files
            )
        )
        before, after, basis = estimate(grams, width)
        return before * (len(sizes) > 3), after, basis

    monkeypatch.setattr(spectra, "_estimate", estimate_with_delayed_convergence)
    spectrum(make_corpus_df(spark, *generate_random_texts(100, 12, 6)), n_values=20)
    assert sizes[3] < 1.2 * sizes[1]
