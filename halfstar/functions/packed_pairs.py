"""NumPy kernels for user-movie pairs packed into arrays; see ``operators.pair_blocks``.

A *cohort* holds all pairs for a set of users, ordered by user. ``degrees`` is the number of pairs
per user, and each pair has a rating count ``n`` and a dictionary-encoded movie ``code``. A *block*
is a group of cohorts that share a movie encoding, ordered by shard and id. A *shard* stores the
local indices (``places``) of each block's movies, so blocks and shards can exchange messages
(``parcels``) that contain only values, without movie ids.
"""

import io
import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle these functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

COHORT_ARRAYS = ("user_ids", "user_n", "user_totals", "degrees", "n", "codes")
MOVIE_ARRAYS = ("movie_ids", "movie_totals", "movie_shards")


def pack_cohort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack a partition's pairs into one row of arrays, with codes indexing its ``movie_ids``."""
    batches = [batch for batch in batches if len(batch)]
    if not batches:
        return
    pairs = pa.Table.from_batches(batches)
    movie_ids, movie_codes = np.unique(
        pairs["movie_id"].to_numpy(), return_inverse=True
    )
    user_ids, user_codes = np.unique(pairs["user_id"].to_numpy(), return_inverse=True)
    n = pairs["n"].to_numpy()
    totals = pairs["total"].to_numpy()
    shards = np.empty(len(movie_ids), np.int64)
    shards[movie_codes] = pairs["shard"].to_numpy()
    order = np.argsort(user_codes * len(movie_ids) + movie_codes)
    yield from _to_packed_table(
        [
            {
                "block": pairs["block"][0].as_py(),
                "user_ids": user_ids,
                "user_n": _downcast_counts(np.bincount(user_codes, n)),
                "user_totals": np.bincount(user_codes, totals),
                "degrees": _downcast_counts(np.bincount(user_codes)),
                "n": _downcast_counts(n[order]),
                "codes": _downcast_counts(movie_codes[order]),
                "movie_ids": movie_ids,
                "movie_totals": np.bincount(movie_codes, totals),
                "movie_shards": _downcast_counts(shards),
            }
        ]
    ).to_batches()


def link_block(cohorts: pa.Table) -> pa.Table:
    """Re-encode a block's cohorts with shared movie codes and add a row of movies per ``shard``."""
    block = cohorts["block"][0].as_py()
    ids = np.unique(
        np.concatenate([*map(_unpack, cohorts["movie_ids"])]), return_counts=True
    )[0]
    totals = np.zeros(len(ids))
    shards = np.empty(len(ids), np.int32)
    for local_ids, local_totals, local_shards in _unpack_arrays(cohorts, *MOVIE_ARRAYS):
        indices = ids.searchsorted(local_ids)
        totals[indices] += local_totals
        shards[indices] = local_shards
    order = np.argsort(shards, kind="stable")
    block_codes = np.empty(len(ids), np.min_scalar_type(len(ids)))
    block_codes[order] = np.arange(len(ids))

    base_row = {"block": block} | dict.fromkeys(
        ("shard", *COHORT_ARRAYS, "movie_ids", "movie_totals")
    )
    rows = [
        base_row
        | dict(
            zip(
                COHORT_ARRAYS,
                [*arrays, block_codes[ids.searchsorted(local_ids)][codes]],
            )
        )
        for *arrays, codes, local_ids in _unpack_arrays(
            cohorts, *COHORT_ARRAYS, "movie_ids"
        )
    ]
    for idx in np.split(order, np.flatnonzero(np.diff(shards[order])) + 1):
        movies = {
            "shard": int(shards[idx[0]]),
            "movie_ids": ids[idx],
            "movie_totals": totals[idx],
        }
        rows.append(base_row | movies)
    return _to_packed_table(rows)


def link_shard(lists: pa.Table) -> pa.Table:
    """Build a row with a shard's sorted movies and each block's indices into them (``places``)."""
    ids = np.unique(
        np.concatenate([*map(_unpack, lists["movie_ids"])]), return_counts=True
    )[0]
    totals, indices = np.zeros(len(ids)), []
    for block_movie_ids, block_totals in _unpack_arrays(
        lists, "movie_ids", "movie_totals"
    ):
        indices.append(_downcast_counts(ids.searchsorted(block_movie_ids)))
        totals[indices[-1]] += block_totals
    return _to_packed_table(
        [
            {
                "shard": lists["shard"][0].as_py(),
                "movie_ids": ids,
                "movie_totals": totals,
                "blocks": lists["block"].to_pylist(),
                "places": [*map(_pack, indices)],
            }
        ]
    )


def send_values(shard: pa.Table, movies: pa.Table) -> pa.Table:
    """Build one message per block with the ``value`` of each of its movies in this shard."""
    values = movies.sort_by("movie_id")["value"].to_numpy()
    shard_id = shard["shard"][0].as_py()
    return _to_packed_table(
        [
            {"receiver": block, "sender": shard_id, "parcel": values[indices]}
            for block, indices in _get_block_routes(shard).items()
        ]
    )


def sum_block_messages(
    shard: pa.Table, parcels: pa.Table, names: Sequence[str]
) -> pa.Table:
    """Return the rating ``total`` and the summed block messages for each movie in a shard."""
    (ids, totals), routes = next(
        _unpack_arrays(shard, "movie_ids", "movie_totals")
    ), _get_block_routes(shard)
    sums = np.zeros((len(names), len(ids)))
    for block, values in _unpack_messages(parcels):
        sums[:, routes[block]] += values
    return pa.table({"movie_id": ids, "total": totals, **dict(zip(names, sums))})


def sum_by_movie(
    cohorts: pa.Table, parcels: pa.Table, terms: Sequence[Callable]
) -> pa.Table:
    """Sum ``terms`` by movie over a block's pairs and return one reply message per shard."""
    shards, payloads = zip(*_unpack_messages(parcels))
    values = np.concatenate(payloads)
    sums = np.zeros((len(terms), len(values)))
    for user_sums, degrees, n, codes in _iter_cohort_user_sums(cohorts, values):
        pair_user_sums = {
            name: np.repeat(column, degrees) for name, column in user_sums.items()
        }
        for term_sums, term in zip(sums, terms):
            np.add.at(term_sums, codes, term(n, pair_user_sums))
    replies = np.split(
        sums, np.cumsum([len(payload) for payload in payloads])[:-1], axis=1
    )
    return _to_packed_table(
        [
            {"receiver": shard, "sender": cohorts["block"][0].as_py(), "parcel": reply}
            for shard, reply in zip(shards, replies)
        ]
    )


def sum_by_user(cohorts: pa.Table, parcels: pa.Table) -> pa.Table:
    """Return the rating count ``n``, ``total`` and summed ``value`` for each user in a block."""
    values = np.concatenate([payload for _, payload in _unpack_messages(parcels)])
    return pa.concat_tables(
        pa.table({"user_id": _unpack(ids), **user_sums})
        for ids, (user_sums, *_) in zip(
            cohorts["user_ids"], _iter_cohort_user_sums(cohorts, values)
        )
    )


def _iter_cohort_user_sums(cohorts: pa.Table, values: np.ndarray) -> Iterator[tuple]:
    """Yield each cohort's per-user sums along with its ``degrees``, ``n`` and ``codes``."""
    for user_n, totals, degrees, n, codes in _unpack_arrays(
        cohorts, *COHORT_ARRAYS[1:]
    ):
        degrees = degrees.astype(np.intp)
        n = n.astype(np.float64)
        codes = codes.astype(np.intp)
        sums = np.add.reduceat(n * values[codes], np.cumsum(degrees) - degrees)
        yield {
            "n": user_n.astype(np.int64),
            "total": totals,
            "value": sums,
        }, degrees, n, codes


def _get_block_routes(shard: pa.Table) -> dict[int, np.ndarray]:
    return dict(
        zip(shard["blocks"][0].as_py(), map(_unpack, shard["places"][0].values))
    )


def _unpack_messages(parcels: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(sender, values)`` for each message, ordered by sender."""
    for row in np.argsort(parcels["sender"].to_numpy()):
        yield parcels["sender"][row].as_py(), _unpack(parcels["parcel"][row])


def _unpack_arrays(table: pa.Table, *names: str) -> Iterator[tuple[np.ndarray, ...]]:
    return zip(*(map(_unpack, table[name]) for name in names))


def _to_packed_table(rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        [
            {
                name: _pack(cell) if isinstance(cell, np.ndarray) else cell
                for name, cell in row.items()
            }
            for row in rows
        ]
    )


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(int(counts.max())))


def _pack(values: np.ndarray) -> bytes:
    np.save(stream := io.BytesIO(), values)
    return stream.getvalue()


def _unpack(cell: pa.BinaryScalar) -> np.ndarray:
    return np.load(pa.BufferReader(cell.as_buffer()))
