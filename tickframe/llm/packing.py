"""Packing documents into training sequences with a fixed mixture of sources.

Deficit round-robin: each source is a queue of documents. For every sequence a source's
credit grows by its share of the sequence length, and it sends its next documents while
the credit covers them; what it could not spend is carried on. A queue that never runs dry
sends a document in round ceil(tokens of its queue up to and with the document / credit per
round), so rounds follow from running sums and no task has to replay the turns before it:
deficits carry across sequences and partitions alike. The documents, in order of rounds,
are laid end to end and cut at sequence ends only, so nothing but the last is padded.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.llm.encode import encoder, id_width, read_definition
from tickframe.llm.shared import stored

#: Documents of a source that one window task orders, and tokens of a block of rounds
CELL_DOCUMENTS = 50_000
BLOCK_TOKENS = 1 << 22


def _encoded(definition: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(definition)
        end = end_id.to_bytes(own.width, "little")
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = [found + end for found in own.encode(part.column(2).to_pylist())]
                yield pa.record_batch(
                    [part.column(0), part.column(1), pa.array([len(i) // own.width for i in ids], pa.int64()),
                     pa.array(ids, pa.binary())], ["doc_id", "source", "doc_tokens", "ids"])
    return run


def pack(documents: DataFrame, tokenizer_file: str, end_id: int, length: int = 2048,
         mixture: dict[str, float] | None = None) -> DataFrame:
    """Pieces of documents (doc_id, text, source) in sequences of ``length`` tokens.

    Returns doc_id, source, doc_tokens, start, length, sequence_id, offset and ids (the
    piece's token ids, little-endian, 2 bytes each, or 4 for a vocabulary beyond 65,536).
    Every document is packed whole, its ids followed by ``end_id``; a null text is empty
    and a null source is a source of its own. ``mixture`` gives sources a weight; the
    others weigh their share of all tokens, as do all by default. When a source is used
    up, the rest fill the sequences in their proportions.
    """
    definition = read_definition(tokenizer_file)
    width = id_width(encoder(definition).vocabulary)
    tokens = stored(
        documents.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), "text")
        .mapInArrow(_encoded(definition, end_id), "doc_id long, source string, doc_tokens long, ids binary")
        .withColumn("row", F.monotonically_increasing_id()))
    # the layout needs lengths alone, so the ids are read once more only
    queue = stored(tokens.select("row", F.coalesce("source", F.lit("")).alias("queue"), F.col("doc_tokens").alias("n"),
                                 F.xxhash64("doc_id").alias("turn")))

    rows, total = queue.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    cells = max(1, rows // CELL_DOCUMENTS)
    queue = queue.withColumn("cell", F.floor((F.col("turn") / 2.0**64 + 0.5) * cells))
    before = Window.partitionBy("queue").orderBy("cell")
    sums = queue.groupBy("queue", "cell").agg(F.sum("n").alias("sum")).select(
        "queue", "cell", (F.sum("sum").over(before) - F.col("sum")).alias("earlier"),
        F.sum("sum").over(Window.partitionBy("queue")).alias("queue_tokens"))
    weight = F.col("queue_tokens") / F.lit(float(max(total, 1)))
    if mixture:
        given = F.create_map(*(F.lit(x) for pair in mixture.items() for x in pair))
        weight = F.coalesce(F.try_element_at(given, "queue").cast("double"), weight)
    within = Window.partitionBy("queue", "cell").orderBy("turn", "row")
    rounds = queue.join(sums, ["queue", "cell"]).select(
        "row", "queue", "n", (F.col("earlier") + F.sum("n").over(within)).alias("sent"), weight.alias("weight")
    ).withColumn("round", F.ceil(F.col("sent") / (F.greatest("weight", F.lit(1e-12)) * length)))

    rounds = rounds.withColumn("block", F.floor(F.col("round") / (BLOCK_TOKENS // length)))
    blocks = rounds.groupBy("block").agg(F.sum("n").alias("sum"))
    blocks = blocks.select("block", (F.sum("sum").over(Window.orderBy("block")) - F.col("sum")).alias("earlier"))
    order = Window.partitionBy("block").orderBy("round", "queue", "sent", "row")
    places = rounds.join(blocks, "block").select(
        "row", (F.col("earlier") + F.sum("n").over(order) - F.col("n")).alias("place"))

    place, n = F.col("place"), F.col("doc_tokens")
    pieces = tokens.join(places, "row").withColumn(
        "sequence_id", F.explode(F.sequence(F.floor(place / length), F.floor((place + n - 1) / length))))
    start = F.greatest(F.lit(0), F.col("sequence_id") * length - place)
    size = F.least(n, (F.col("sequence_id") + 1) * length - place) - start
    return pieces.select(
        "doc_id", "source", "doc_tokens", start.alias("start"), size.alias("length"), "sequence_id",
        (place + start - F.col("sequence_id") * length).alias("offset"),
        F.col("ids").substr((start * width + 1).cast("int"), (size * width).cast("int")).alias("ids"))
