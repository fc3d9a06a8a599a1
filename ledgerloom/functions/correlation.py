"""Pearson correlations between two blocks of series, inside one task."""

from __future__ import annotations

import numpy as np
import pandas as pd


def _by_date(block: pd.DataFrame, dates: np.ndarray) -> tuple[np.ndarray, ...]:
    """Per series and date: number of values, their mean, their squares around it, lowest and highest."""
    shape = (len(block), len(dates))
    row = np.repeat(np.arange(len(block)), block["date"].map(len))
    at = (row, np.searchsorted(dates, np.concatenate(block["date"].to_list())))
    x = np.concatenate(block["x"].to_list())
    n, mean, squares = np.zeros(shape), np.zeros(shape), np.zeros(shape)
    low, high = np.full(shape, np.inf), np.full(shape, -np.inf)
    np.add.at(n, at, 1)
    np.add.at(mean, at, x)
    mean /= np.maximum(n, 1)
    np.add.at(squares, at, (x - mean[at]) ** 2)
    np.minimum.at(low, at, x)
    np.maximum.at(high, at, x)
    return n, mean, squares, low, high


def correlate_blocks(first: pd.DataFrame, second: pd.DataFrame) -> pd.DataFrame:
    """Rows (symbol_id, other_id, days, correlation), smaller id first, for the series of ``first`` with
    those of ``second`` that share a date. Both hold symbol_id, date and x (lists), block and other_block;
    a block compared with itself gives each pair once."""
    found = {"symbol_id": [], "other_id": [], "days": [], "correlation": []}
    if len(first) and len(second):
        same = first["block"].iat[0] == first["other_block"].iat[0]
        dates = np.unique(np.concatenate([*first["date"], *second["date"]]))
        ids, others = first["symbol_id"].to_numpy(), second["symbol_id"].to_numpy()
        n2, mean2, squares2, low2, high2 = _by_date(second, dates)
        sums2 = n2 * mean2
        for i, (n1, mean1, squares1, low1, high1) in enumerate(zip(*_by_date(first, dates))):
            days = n2 @ n1
            pick = np.flatnonzero((days > 0) & (others > ids[i]) if same else days > 0)
            days, on = days[pick], n1 > 0
            weight = n2[np.ix_(pick, on)] * n1[on]
            centre1 = (n2[pick] @ (n1 * mean1)) / days
            centre2 = (sums2[pick] @ n1) / days
            d1 = mean1[on] - centre1[:, None]
            d2 = mean2[np.ix_(pick, on)] - centre2[:, None]
            covariance = np.einsum("ij,ij,ij->i", weight, d1, d2)
            spread1 = np.einsum("ij,ij,ij->i", weight, d1, d1) + n2[pick] @ squares1
            spread2 = np.einsum("ij,ij,ij->i", weight, d2, d2) + squares2[pick] @ n1
            # Equal values can differ from their mean by rounding: where little is left, they are compared.
            vary = (spread1 > 1e-20 * days * centre1**2) & (spread2 > 1e-20 * days * centre2**2)
            for k in np.flatnonzero(~vary):
                common = on & (n2[pick[k]] > 0)
                j = pick[k]
                vary[k] = low1[common].min() < high1[common].max() and low2[j, common].min() < high2[j, common].max()
            scale = np.sqrt(spread1) * np.sqrt(spread2)
            vary &= scale > 0
            r = np.divide(covariance, scale, out=np.full(len(pick), np.nan), where=vary)
            found["symbol_id"].append(np.minimum(ids[i], others[pick]))
            found["other_id"].append(np.maximum(ids[i], others[pick]))
            found["days"].append(days.round().astype("int64"))
            found["correlation"].append(np.clip(r, -1, 1))
    columns = {k: np.concatenate(v) if v else np.empty(0) for k, v in found.items()}
    columns["correlation"] = pd.array(columns["correlation"], dtype="Float64") if len(columns["days"]) else columns["correlation"]
    return pd.DataFrame(columns)
