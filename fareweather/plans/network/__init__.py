"""Graph analyses of zones connected by trips or shared neighbourhoods."""
