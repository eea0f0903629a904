"""Text corpus preparation for language-model training: scoring, filtering, deduplication, mixing and packing."""

from tickloom.models.shipping import register_pickle_by_value

register_pickle_by_value(__name__)
