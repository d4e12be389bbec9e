"""Brute-force reference prefix trie, built by enumerating every prefix of every conversation."""

import hashlib
from collections import Counter, defaultdict


def reference_trie_summary(conversations):
    """Return one summary row per trie node, given a mapping from conversation ID to a list of ``(role, text)``."""
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    child_counts = Counter(prefix[:-1] for prefix in ids_by_prefix if prefix)
    leaf_counts = Counter()
    saved_bytes = Counter()
    for prefix, ids in ids_by_prefix.items():
        for depth in range(len(prefix) + 1):
            leaf_counts[prefix[:depth]] += prefix not in child_counts
            saved_bytes[prefix[:depth]] += (
                (len(ids) - 1) * len(prefix[-1][1].encode()) if prefix else 0
            )

    def summarise_node(prefix, ids):
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in ids
            if len(conversations[conv_id]) == len(prefix)
        )
        counts = (
            len(ids),
            child_counts[prefix],
            leaf_counts[prefix],
            saved_bytes[prefix],
        )
        parent_id = ids_by_prefix[prefix[:-1]][0] if prefix else None
        return (
            ids[0],
            len(prefix),
            parent_id,
            *counts,
            hashlib.sha256(terminal_ids.encode()).hexdigest(),
        )

    return sorted(summarise_node(*node) for node in ids_by_prefix.items())
