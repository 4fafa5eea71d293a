"""Table operators: refine, genres, products, insights and audits."""
