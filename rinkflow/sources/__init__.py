"""Raw feed readers and the landing (bronze) layer."""
