"""Product affinity jobs based on customer purchases."""

from tillstar.products.baskets import products_bought_together
from tillstar.products.category_sets import frequent_category_sets
from tillstar.products.sequences import product_families, product_rank
from tillstar.products.similarity import similar_products

__all__ = [
    "frequent_category_sets",
    "product_families",
    "product_rank",
    "products_bought_together",
    "similar_products",
]
