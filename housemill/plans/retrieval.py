"""Queries for the chatbot's retrieval pipeline: documents, vectors, neighbours and prompts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, monotonically_increasing_id
from pyspark.sql.types import ArrayType

from housemill.functions.vectors import is_valid_vector
from housemill.jobs.index import (
    index_chunks,
    index_listings,
    index_words,
    listed_vectors,
)
from housemill.retrieval import cells, documents, prompts, search
from housemill.retrieval.chunking import RecursiveTextSplitter, split_into_chunks
from housemill.retrieval.encoders import Encoder, WordEncoder
from housemill.retrieval.index import SearchIndex, refresh_plan
from housemill.retrieval.meaning import MeaningEncoder
from housemill.retrieval.prompts import PROMPT_COLUMNS, PromptTemplate
from housemill.retrieval.search import NEIGHBOURS
from housemill.retrieval.stored import StoredCellIndex
from housemill.retrieval.text_index import TextIndex, extract_terms
from housemill.runtime import output_path, new_scratch_path, stage
from housemill.schemas import (
    CHAT_MESSAGES,
    DOUBLE,
    FACT,
    INT,
    LISTING_VECTORS,
    PROPERTY,
    make_schema,
)
from housemill.sources.tables import read_table, create_small_df, write_table
from housemill.sources.warehouse import Warehouse

_CENTROID_SCHEMA = make_schema(("cell", "centre"), cell=INT, centre=ArrayType(DOUBLE))


def _read_usable_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LISTING_VECTORS).filter(is_valid_vector())


def _read_encoded_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return prompts.user_messages(read_table(spark, data_dir, CHAT_MESSAGES)).filter(
        is_valid_vector()
    )


def _read_text_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return prompts.worded_questions(read_table(spark, data_dir, CHAT_MESSAGES))


def _find_exact_neighbours(
    questions: DataFrame, corpus: DataFrame, count: int, index: str | None
) -> DataFrame:
    """Return ranked exact nearest neighbours. Cells persisted at ``index`` are fitted only once."""
    if index:
        neighbours = StoredCellIndex.following(corpus, index).nearest(
            questions, "message_id", count
        )
    else:
        neighbours = search.nearest(questions, "message_id", corpus, count)
    return search.explode_neighbours(neighbours, "message_id")


def _build_listing_index(
    spark: SparkSession, data_dir: str, encoder: Encoder, folder: str | None = None
) -> SearchIndex:
    folder = folder or new_scratch_path(spark, "index")
    return index_listings(Warehouse(spark, data_dir), folder, encoder)


def listing_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each listing as a plain-text document for the chatbot to search."""
    return documents.plain_documents(Warehouse(spark, data_dir).tables())


def labelled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render all warehouse columns of each listing as ``column: value`` lines."""
    return documents.full_documents(Warehouse(spark, data_dir).tables())


def pack_listing_documents(
    spark: SparkSession, data_dir: str, size: int = 100
) -> DataFrame:
    """Concatenate each batch of ``size`` consecutive listings into one document."""
    return documents.packed_documents(Warehouse(spark, data_dir).tables(), size)


def chunk_descriptions(
    spark: SparkSession,
    data_dir: str,
    size: int = documents.CHUNK_SIZE,
    overlap: int = documents.CHUNK_OVERLAP,
) -> DataFrame:
    """Split each ad description into overlapping chunks that fit an encoder's input limit."""
    ads = Warehouse(spark, data_dir).table(PROPERTY)
    return documents.chunks(
        ads.select(PROPERTY.key, "description"), "description", size, overlap
    )


def chunk_documents_at_separators(
    spark: SparkSession,
    data_dir: str,
    size: int = documents.CHUNK_SIZE,
    overlap: int = documents.CHUNK_OVERLAP,
) -> DataFrame:
    """Split labelled documents into overlapping chunks at paragraph, line or word boundaries."""
    texts = labelled_documents(spark, data_dir)
    return split_into_chunks(texts, "text", RecursiveTextSplitter(size, overlap))


def history_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a search query from each user message and its conversation history."""
    return prompts.with_history(read_table(spark, data_dir, CHAT_MESSAGES)).drop("text")


def plan_vector_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incremental changes needed to sync the stored vectors with the warehouse."""
    vectors = read_table(spark, data_dir, LISTING_VECTORS)
    return refresh_plan(Warehouse(spark, data_dir).table(FACT), vectors)


def nearest_listings_exact(
    spark: SparkSession,
    data_dir: str,
    count: int = NEIGHBOURS,
    index: str | None = None,
) -> DataFrame:
    """Find the exact nearest listing vectors for each question vector.

    Calls with the same ``index`` directory reuse the cells fitted by the first call.
    """
    questions = _read_encoded_questions(spark, data_dir)
    corpus = _read_usable_vectors(spark, data_dir)
    return _find_exact_neighbours(questions, corpus, count, index)


def nearest_listings_approx(
    spark: SparkSession,
    data_dir: str,
    count: int = NEIGHBOURS,
    probes: int | None = None,
) -> DataFrame:
    """Find the approximate nearest listings for each question by probing a subset of cells."""
    questions = _read_encoded_questions(spark, data_dir)
    corpus = _read_usable_vectors(spark, data_dir)
    neighbours = search.find_approximate_neighbours(
        questions, "message_id", corpus, count, probes
    )
    return search.explode_neighbours(neighbours, "message_id")


def similar_listings_approx(
    spark: SparkSession,
    data_dir: str,
    count: int = NEIGHBOURS,
    probes: int | None = None,
) -> DataFrame:
    """Find the approximate nearest neighbours of each listing, excluding self-matches."""
    neighbours = search.find_corpus_neighbours(
        _read_usable_vectors(spark, data_dir), count, probes
    )
    return search.explode_neighbours(neighbours, "id", "similar_id")


def serve_stored_search_index(
    spark: SparkSession,
    data_dir: str,
    count: int = NEIGHBOURS,
    output: str | None = None,
) -> DataFrame:
    """Write the listing vectors to a cell index, then reopen and search it for each question."""
    folder = output_path(spark, output, "cells")
    StoredCellIndex.write(_read_usable_vectors(spark, data_dir), folder)
    questions = _read_encoded_questions(spark, data_dir)
    return StoredCellIndex.open(spark, folder).serve(questions, "message_id", count)


def serve_quantised_search_index(
    spark: SparkSession,
    data_dir: str,
    count: int = NEIGHBOURS,
    code_bytes: int = 16,
    output: str | None = None,
) -> DataFrame:
    """Write a quantised index of the listing vectors, search it, and re-rank by exact distance."""
    folder = output_path(spark, output, "cells")
    StoredCellIndex.write(
        _read_usable_vectors(spark, data_dir), folder, code_bytes=code_bytes
    )
    questions = _read_encoded_questions(spark, data_dir)
    return StoredCellIndex.open(spark, folder).serve_quantised(
        questions, "message_id", count
    )


def serve_stored_text_index(
    spark: SparkSession,
    data_dir: str,
    count: int = NEIGHBOURS,
    output: str | None = None,
) -> DataFrame:
    """Write a full-text index of the listings and run an exact search for each question."""
    folder = output_path(spark, output, "words")
    index_words(Warehouse(spark, data_dir), folder)
    questions = _read_text_questions(spark, data_dir)
    return TextIndex.open(spark, folder).search(questions, "message_id", "text", count)


def search_listings_by_meaning(
    spark: SparkSession,
    data_dir: str,
    count: int = NEIGHBOURS,
    encoder: MeaningEncoder = MeaningEncoder(),
    output: str | None = None,
) -> DataFrame:
    """Fit an encoder on the listings and run a semantic search for each question and its terms.

    The result has an ``embedding`` for every listing, question and term. Questions and terms with
    a non-zero embedding also get their nearest ``listing_ids``.
    """
    folder = output_path(spark, output, "meanings")
    _build_listing_index(spark, data_dir, encoder, folder)
    index = SearchIndex.open(spark, folder, encoder)
    questions = _read_text_questions(spark, data_dir)
    terms = questions.select(explode(extract_terms("text")).alias("text")).distinct()
    queries = stage(
        questions.selectExpr("'question' kind", "string(message_id) item", "text")
        .union(terms.selectExpr("'word'", "text item", "text"))
        .select("kind", "item", index.encode("text").alias("embedding"))
        .withColumn("key", monotonically_increasing_id())
    )
    neighbours = index.structure.nearest(
        queries.filter("exists(embedding, x -> x != 0)"), "key", count
    )
    query_results = queries.join(neighbours, "key", "left").selectExpr(
        "kind", "item", "embedding", "coalesce(neighbours.id, array()) listing_ids"
    )
    listings = index.entries.selectExpr(
        "'listing'", "string(id)", "embedding", "array()"
    )
    return query_results.union(listings)


def cluster_listing_vectors(
    spark: SparkSession,
    data_dir: str,
    cell_count: int = 16,
    seed: int = cells.SEED,
    output: str | None = None,
) -> DataFrame:
    """Run k-means, write the centroids, and return each vector's cell and centroid distance."""
    clustering = cells.cluster_vectors(
        _read_usable_vectors(spark, data_dir), cell_count, seed
    )
    rows = (
        {"cell": i, "centre": centroid}
        for i, centroid in enumerate(clustering.centres.tolist())
    )
    write_table(
        create_small_df(spark, rows, _CENTROID_SCHEMA),
        output_path(spark, output, "centres"),
    )
    return clustering.members.drop("embedding")


def build_prompts(
    spark: SparkSession,
    data_dir: str,
    count: int = NEIGHBOURS,
    template: PromptTemplate = PromptTemplate(),
    index: str | None = None,
) -> DataFrame:
    """Build a prompt for each question from its nearest listings, using the stored vectors.

    Calls with the same ``index`` directory reuse the cells fitted by the first call.
    """
    warehouse = Warehouse(spark, data_dir)
    questions = _read_encoded_questions(spark, data_dir).filter("text is not null")
    corpus = listed_vectors(warehouse, read_table(spark, data_dir, LISTING_VECTORS))
    neighbours = _find_exact_neighbours(questions, corpus, count, index)
    tables = warehouse.tables()
    # Render documents only for the retrieved listings.
    facts = neighbours.join(tables[FACT], "id")
    hits = documents.plain_documents({**tables, FACT: facts}, "message_id", "rank")
    return prompts.assemble_prompts(questions, hits, template).select(*PROMPT_COLUMNS)


def build_retrieval_index(
    spark: SparkSession,
    data_dir: str,
    encoder: Encoder = WordEncoder(),
    output: str | None = None,
) -> DataFrame:
    """Encode the listing documents, write the search index, and read back its entries."""
    return _build_listing_index(spark, data_dir, encoder, output).entries


def retrieve_documents(
    spark: SparkSession,
    data_dir: str,
    count: int = NEIGHBOURS,
    encoder: Encoder = WordEncoder(),
) -> DataFrame:
    """Return the documents nearest to each question's text, with their ranks and distances."""
    questions = _read_text_questions(spark, data_dir)
    hits = _build_listing_index(spark, data_dir, encoder).search(
        questions, "message_id", "text", count
    )
    return hits.select("message_id", "rank", "id", "squared_distance", "text")


def questions_to_prompts(
    spark: SparkSession,
    data_dir: str,
    count: int = NEIGHBOURS,
    template: PromptTemplate = PromptTemplate(),
    encoder: Encoder = WordEncoder(),
    output: str | None = None,
) -> DataFrame:
    """Index the listings, search them for every question's text, and write the prompts."""
    questions = _read_text_questions(spark, data_dir)
    hits = _build_listing_index(spark, data_dir, encoder).search(
        questions, "message_id", "text", count
    )
    prompts_df = prompts.assemble_prompts(questions, hits, template).select(
        *PROMPT_COLUMNS
    )
    return write_table(prompts_df, output_path(spark, output, "prompts"))


def conversational_retrieval(
    spark: SparkSession,
    data_dir: str,
    count: int = NEIGHBOURS,
    encoder: Encoder = WordEncoder(),
    output: str | None = None,
) -> DataFrame:
    """Retrieve the labelled document chunks nearest to each question and its chat history."""
    folder = output or new_scratch_path(spark, "index")
    index = index_chunks(Warehouse(spark, data_dir), folder, encoder)
    return index.search(
        history_queries(spark, data_dir), "message_id", "query", count
    ).selectExpr(
        "message_id",
        "rank",
        "listing_id id",
        "chunk_no",
        "text chunk",
        "sqrt(squared_distance) distance",
    )
