"""Pipeline layers from raw responses to gold tables, and the refresh jobs that build them."""
