"""Pack tokenized documents into fixed-length training sequences with little padding."""

from spend_ledger.llm.packing.sequences import assemble_sequences, pack_documents

__all__ = ["assemble_sequences", "pack_documents"]
