"""Column functions: vault hash keys, change fingerprints and exact arithmetic."""

from vaultforge.functions.hashing import ATTR_SEP, LINK_SEP, hash_diff, hash_key, key_text, link_hash_key

__all__ = [
    "ATTR_SEP", "LINK_SEP", "hash_key", "hash_diff", "link_hash_key", "key_text",
    
]
