"""Text corpus preprocessing for LLM training: filtering, deduplication and tokenization."""

from tillhouse.session import register_module_by_value

register_module_by_value(__name__)
