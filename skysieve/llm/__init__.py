"""Operators that prepare text for training language models.

Archives, mixing, quality, fingerprints, near-duplicates, tokenization and
the shards a training run reads. Nothing else in the library imports this
package.
"""
